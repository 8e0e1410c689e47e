"""Readers for Parquet tables, document directories, text files and delimited exports."""
