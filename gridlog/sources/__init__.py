"""Readers and writers: delimited text, raw lines with line numbers, JSON, Parquet, listings, JDBC, datasets."""
