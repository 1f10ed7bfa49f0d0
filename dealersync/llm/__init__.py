"""Operators that prepare text and vectors for training language models.

Nothing outside this subpackage depends on it. Each module holds one operator
with its general interface and a function of (spark, folder) that applies it to
the ``documents`` or ``embeddings`` table of a lake folder.
"""
