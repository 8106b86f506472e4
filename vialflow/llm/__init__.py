"""Operators that turn crawled documents into training data for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the standard tables and adds the digest columns used to compare results.
"""
