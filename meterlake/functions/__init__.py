"""Column expressions: exact rounding, trip rules and trip features."""
