"""Approximate aggregations that use mergeable sketches to avoid shuffling the full match table."""
