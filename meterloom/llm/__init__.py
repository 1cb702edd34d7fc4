"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package. All operators treat null text as empty, process
text of any length without truncation, and return an empty result for empty input. They select the
required columns first, so extra input columns cannot collide with internal ones. Each operator
documents how it handles null ids and duplicate rows.
"""
