"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator preserves all input rows and columns and appends its
output columns. An output column overwrites any input column with the same name.
"""
