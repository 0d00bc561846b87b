"""Batch jobs that sequence operators and writes so they are safe to rerun after an interruption."""
