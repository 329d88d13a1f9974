"""Column expressions for text, dates, numbers, money, JSON and cryptography."""
