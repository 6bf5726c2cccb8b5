"""Transformations from DataFrames to DataFrames or fitted models, independent of table names and paths."""
