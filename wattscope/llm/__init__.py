"""Operators for preparing text corpora: deduplication, filtering, scoring, sharding and encoding.

Nothing else in the library imports this subpackage. ``jobs`` holds ready-made jobs over a
folder of tables; every other module holds one operator over any DataFrame.
"""
