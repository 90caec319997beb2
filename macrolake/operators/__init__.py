"""Transformations used by the jobs. Each takes DataFrames and returns a DataFrame."""
