"""Structured Streaming jobs for the live feed and for an upload directory.

Readings can arrive arbitrarily late and must not be dropped, so the jobs use no watermarks. State
bounded by the number of series is kept in Spark's state store. State that grows over time is kept
in the output table, and each micro-batch reads only the weekly partitions it affects.
"""
