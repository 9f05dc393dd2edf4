"""Readers that return DataFrames; scans stay lazy so filters and column
pruning reach the files."""
