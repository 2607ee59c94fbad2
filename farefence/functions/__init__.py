"""Column expressions for all row-level business rules."""
