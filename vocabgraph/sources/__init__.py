"""Readers and writers: Parquet tables, JDBC, download files, extract CSV, bulk-import CSV
and the versioned graph store."""
