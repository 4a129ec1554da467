"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of texts or pages; ``jobs`` applies
them to the tables of a data folder. Nothing outside this subpackage imports it.
"""
