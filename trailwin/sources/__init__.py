"""Readers and writers: Parquet tables, landed records, delimited text
and the raw lines of delivered files."""
