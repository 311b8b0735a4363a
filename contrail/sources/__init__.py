"""Readers and writers: Parquet tables, headed CSV files and JDBC."""
