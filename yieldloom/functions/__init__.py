"""Column expressions for times, readings, CSV fields and ratios, all built from native functions."""
