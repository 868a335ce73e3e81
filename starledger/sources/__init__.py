"""Reading and writing: declared schemas, Parquet tables, JSON Lines and CSV."""
