"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame and the names of its input columns. It reads only those columns, so extra columns
never collide with its internal ones. ``queries`` applies each operator to a directory of tables.
"""
