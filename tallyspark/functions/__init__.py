"""Column expressions: rounding, dates, parsing, metric formulas and distributions."""
