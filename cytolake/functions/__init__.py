"""Column-expression helpers: rounding, text labels, null-safe joins and distribution functions."""
