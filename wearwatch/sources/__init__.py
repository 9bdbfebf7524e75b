"""Readers and writers for Parquet tables, raw text files, keyed tables and shared scratch space."""
