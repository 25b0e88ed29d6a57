"""Operators that turn delivered text into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to a folder of tables. Nothing
else in the library imports this package.
"""
