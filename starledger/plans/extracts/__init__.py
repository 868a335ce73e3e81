"""Extracts of the cleaned tables for downstream consumers that need only a subset of the data."""
