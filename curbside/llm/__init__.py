"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents, pages or vectors;
``jobs`` applies them to a folder of tables.
"""
