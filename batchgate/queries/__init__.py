"""Reports and jobs exposed as functions of ``(spark, tables)`` over exports or live ledgers.

Jobs that write run against isolated copies in a scratch namespace and return what they wrote;
the input is never modified. Where a result can be expressed in SQL, an equivalent DuckDB query
is defined next to the function, and the tests compare the two outputs.
"""
