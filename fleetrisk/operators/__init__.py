"""DataFrame operators: each takes conformed DataFrames and returns a lazy DataFrame."""
