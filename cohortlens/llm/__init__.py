"""Preparation of text corpora for language-model training.

Each module holds one operator on a DataFrame of documents, and a query that
applies it to the ``documents`` table of a folder.
"""
