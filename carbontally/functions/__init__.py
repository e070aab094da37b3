"""Column expressions for time zones, dates, labels, strings and emission formulas."""
