"""Column expressions for ratios, timezone-independent time arithmetic and strict string parsing."""
