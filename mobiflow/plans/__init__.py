"""Whole jobs over a data directory: each reads the input tables and returns a DataFrame."""
