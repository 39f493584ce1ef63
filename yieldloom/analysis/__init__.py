"""Analytical queries over runs and quality logs. Each takes DataFrames and returns a DataFrame."""
