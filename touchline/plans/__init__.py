"""Batch pipelines, with one package per subject area.

In each package, ``jobs`` contains the entry points that take a session and a directory, the other modules
contain the DataFrame transformations, and ``sql/`` contains reference queries for the tests.
"""
