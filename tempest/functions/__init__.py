"""Column expressions: parsing, formatting and time helpers."""
