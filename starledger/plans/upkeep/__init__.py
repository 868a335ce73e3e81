"""Incremental maintenance of stored tables and reports as new and corrected records arrive."""
