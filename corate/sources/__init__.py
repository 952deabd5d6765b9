"""Readers and writers: Parquet tables, CSV files, text results and updatable tables."""
