"""Column expressions and small join helpers used by the operators."""
