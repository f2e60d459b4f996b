"""Operators that turn a raw text corpus into training data.

Every operator is a function from DataFrame to DataFrame with the column
names as parameters.  ``queries`` applies them to the tables of a data folder.
"""
