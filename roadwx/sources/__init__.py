"""Readers and writers: legacy CSV files, Parquet tables, JDBC and publishing."""
