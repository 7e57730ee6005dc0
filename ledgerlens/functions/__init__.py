"""Column expressions: text, money, calendar and scoring helpers."""
