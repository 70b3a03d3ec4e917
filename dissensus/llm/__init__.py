"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer `doc_id` and a string `text` column. Operators that return
documents preserve all other columns, except that output columns overwrite input columns of the same name.
"""
