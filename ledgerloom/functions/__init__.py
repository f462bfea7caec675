"""Column expressions for the values found in bank files."""
