"""Column expressions. All use only Spark built-ins, so rows are never serialized to Python."""
