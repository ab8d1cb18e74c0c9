"""Column expressions: code normalisation, rounding, formatting, geometry."""
