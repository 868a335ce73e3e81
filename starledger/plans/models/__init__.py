"""Scoring, prediction and clustering models, trained on full tables with Spark and MLlib."""
