"""Column expressions: parsing of landing text and shared metric formulas."""
