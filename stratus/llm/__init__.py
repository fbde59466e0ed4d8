"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and works on whole tables: see
the module docstrings for what each one does with nulls, empty texts, ties
and repeated rows.
"""
