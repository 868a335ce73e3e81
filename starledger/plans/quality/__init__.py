"""Data quality: missing values, duplicates, key conflicts, orphaned foreign keys and stale counts."""
