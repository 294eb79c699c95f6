"""Column expressions: text, dates, numbers, exact rounding and bands."""
