"""DataFrame transforms: each takes and returns DataFrames and chains with ``transform``."""
