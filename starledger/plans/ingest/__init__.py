"""Data ingestion and export: load and validate raw exports, and write cleaned tables."""
