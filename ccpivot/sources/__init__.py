"""Readers and writers: Parquet tables, strict delimited text, landed edge files and trial logs."""
