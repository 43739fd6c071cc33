"""Text corpus preparation for model training: scoring, deduplication, mixing and packing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""
