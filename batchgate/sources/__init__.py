"""Readers for exported tables and landed files."""
