"""Preparation of language-model training data: filtering, deduplication, mixing, packing, scoring, search.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of tables. Nothing else in the library needs this
subpackage.
"""
