"""Parquet writers and table maintenance: append, compact, overwrite and merge."""
