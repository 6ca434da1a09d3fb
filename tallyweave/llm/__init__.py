"""Prepare text corpora for training language models.

Operators take DataFrames with a ``text`` (or ``html``) column and, where rows are compared with
each other, an id. Nothing else in the library depends on this package.
"""
