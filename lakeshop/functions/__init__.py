"""Column expressions and seeded random values shared by the operators."""
