"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or vectors, pages, conversations)
and a ``run_<name>(spark, source_dir)`` job that applies it to a whole table of the folder.
"""
