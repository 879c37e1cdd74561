"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames.  ``queries`` applies each of them
to the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.
"""
