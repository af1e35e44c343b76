"""Operators that prepare text for training language models.

Each takes a DataFrame of documents, with an integer ``doc_id`` and a ``text`` column, and processes
whole documents. IDs should be unique and non-null; every operator documents how it handles duplicate
or null IDs. ``jobs`` runs the operators on the tables in a data directory. Nothing else in Touchline
imports this package.
"""
