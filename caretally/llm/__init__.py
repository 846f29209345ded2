"""Text corpus preparation for language model training.

Operators take DataFrames with the columns ``doc_id`` and ``text``; ``queries`` applies each of them to a directory of
Parquet tables. Nothing else in the library depends on this package.
"""
