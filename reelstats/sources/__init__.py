"""Readers and writers: Parquet tables, CSV line files, TSV results, catalog tables."""
