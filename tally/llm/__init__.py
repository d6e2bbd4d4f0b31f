"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator with its own docstring on inputs, odd rows and
results; ``jobs`` applies them to the ``documents`` and ``embeddings`` tables.
"""
