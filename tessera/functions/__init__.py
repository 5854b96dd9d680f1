"""Column expressions: text rules, word counting, JSON wire form."""
