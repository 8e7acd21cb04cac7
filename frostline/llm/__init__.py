"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame
with its parameters as arguments. ``jobs`` applies them to the tables of a
data folder. Nothing else in the library depends on this subpackage.
"""
