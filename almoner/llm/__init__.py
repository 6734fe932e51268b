"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage, so it can be left out of a deployment.
Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
