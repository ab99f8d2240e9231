"""Column expressions: name keys, bimesters, polygon geometry and projections."""
