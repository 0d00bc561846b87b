"""Operators that prepare text corpora for training language models.

They take documents with an integer ``doc_id`` and a ``text`` column, treat null text as empty, and
ignore or pass through all other columns, regardless of name. Most scan their input more than once
and require deterministic rows and row order when a task is rerun, so pass them a materialized table.
Nothing else in the library depends on this package.
"""
