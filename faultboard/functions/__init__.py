"""Column expressions for timestamps, name parsing, numeric values and report formatting."""
