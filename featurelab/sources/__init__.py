"""Readers and writers for Parquet tables, CSV, text corpora and experiment bundles."""
