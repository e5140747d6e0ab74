"""Column expressions and scalar formulas shared by the operators."""
