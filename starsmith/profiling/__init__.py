"""Source data profiling: column values, keys and relationships between tables."""
