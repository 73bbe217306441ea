"""Operators that clean, filter, format and score text corpora for language-model training.

Every operator takes and returns DataFrames. Documents are rows with a ``doc_id`` and a ``text``;
other columns pass through untouched unless an operator's docstring says otherwise. An output
column replaces an input column of the same name.
"""
