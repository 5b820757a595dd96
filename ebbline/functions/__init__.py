"""Column expressions for business rules that apply to a single value or row."""
