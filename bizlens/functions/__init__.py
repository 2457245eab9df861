"""Column expressions: exact rounding, text cleaning and calendar helpers."""
