"""Readers: the message log, landed text files and the parquet input tables."""
