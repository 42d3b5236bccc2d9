"""Structured Streaming jobs over event exports: capture, running counts, alerts.

Every operator also accepts a batch DataFrame and then returns the rows the
stream would hold at the end of the same input.
"""
