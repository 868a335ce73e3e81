"""Batch analyses, with one package per subject area.

Each package has three kinds of module: DataFrame transforms, `jobs` that apply them to the tables
in a data directory, and `sql` with equivalent DuckDB reference queries for testing.
"""
