"""Structured Streaming versions of the load and of some reports.

Results and ratings can arrive decades late and must still be processed, so no watermarks are used.
A table's final content is independent of batch boundaries, arrival order and restarts.
"""
