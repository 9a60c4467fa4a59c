"""Readers and writers for Parquet folders, table stores, the catalog, CSV and JDBC."""
