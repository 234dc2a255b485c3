"""Operators that turn a raw document corpus into training data for language models.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to a folder of tables.
"""
