"""Readers and writers: raw feed files, Parquet tables, JSON Lines and scratch space."""
