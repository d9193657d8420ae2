"""Column expressions and small per-group numeric kernels."""
