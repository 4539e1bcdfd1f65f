"""Genomic annotation releases as Parquet tables with a common join key.

Every table with genomic coordinates uses the key columns ``chromosome`` (no ``chr`` prefix),
``start`` (1-based), ``end`` (inclusive), ``reference`` and ``alternate``, so tables from different
providers can be joined directly.
"""

__version__ = "0.1.0"
