"""Operators that turn a large corpus into training data for a language model.

Document rows have an integer id and a text column; vector rows have an integer id and a numeric
array. Each operator's docstring describes how it handles edge cases. See README.md in this package
for an overview.
"""
