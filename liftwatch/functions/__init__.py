"""Column expressions for timestamps, numbers and text cells."""
