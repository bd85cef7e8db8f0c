"""Readers and writers: delimited register files and Parquet layers."""
