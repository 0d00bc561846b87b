"""Parquet tables in a catalog namespace, and scratch space on shared storage."""
