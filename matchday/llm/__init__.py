"""Preparing text corpora for language-model training: filters, duplicates, formats and packing.

Each module is one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.  Nothing else in the library imports this package.
"""
