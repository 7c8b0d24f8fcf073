"""Operators that turn a table of documents into training data.

Nothing else in the library imports this subpackage.
"""
