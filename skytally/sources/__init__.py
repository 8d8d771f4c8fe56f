"""Readers and writers for CSV, Parquet tables, stored tables and shared scratch space."""
