"""Readers: Parquet tables, topics, files, JDBC tables and catalogs."""
