"""Prepare language model training data from a text corpus.

Nothing else in the library imports this package. Its operators take and return DataFrames, and
``queries`` applies each of them to a directory of tables.
"""
