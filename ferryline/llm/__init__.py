"""Operators for preparing text corpora: filtering, deduplication, decontamination, encoding.

Each module holds one operator, a function from DataFrame to DataFrame with its
parameters as arguments, and the report that applies it to a folder of tables.
``rows`` and ``text`` hold what they share.
"""
