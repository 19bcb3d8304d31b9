"""Column expressions and small per-row helpers used by the operators."""
