"""Readers: Parquet tables, text files and folders, sockets and message topics."""
