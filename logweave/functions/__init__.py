"""Column expressions for the raw formats the jobs receive."""
