"""Operators that prepare a text corpus for training a language model.

Documents are rows with a ``doc_id`` and a ``text``. Every operator takes and returns DataFrames. Other columns
never collide with an operator's temporary columns; when an operator adds a column to its input, it replaces any
existing column of that name. Empty input produces an empty result with the usual schema.
"""
