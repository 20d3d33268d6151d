"""Column expressions shared across operators: missing tokens, number parsing, UTC dates, ratios."""
