"""Operators that prepare text and vectors for model training, each over whole DataFrames."""
