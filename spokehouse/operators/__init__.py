"""Transformations and analyses that take DataFrames and return DataFrames."""
