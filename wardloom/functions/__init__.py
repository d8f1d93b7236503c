"""Column expressions and other per-value helpers."""
