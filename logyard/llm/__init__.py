"""Preparation of text corpora for training language models: scoring, de-duplicating, mixing,
tokenizing and packing the ``documents`` table. Nothing else in the library imports this."""
