"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or conversations, and
a ``run_*`` function that applies it to the tables in a folder.
"""
