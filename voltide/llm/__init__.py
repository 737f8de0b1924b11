"""Preparing text corpora for language-model training.

Every module holds one operator over a DataFrame of texts and the job that runs it over a
folder of tables.  The operators share a few conventions:

* a missing text counts as an empty one, and a missing ``doc_id`` is a value like any other;
* rows are never merged: repeated rows give repeated results;
* columns beyond those an operator reads are ignored, whatever they are called.
"""
