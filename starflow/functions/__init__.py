"""Column expressions: time conversion, calendar parts and text-to-number casts."""
