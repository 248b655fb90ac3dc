"""Column expressions: cleaning, standardizing, parsing and unit conversion."""
