"""DataFrame transformations.

Operators never modify stored tables. Most are lazy, but some eagerly detect hot keys or materialize
an intermediate result in scratch storage.
"""
