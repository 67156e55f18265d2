"""Spatial operators: job-independent functions that transform layers into DataFrames."""
