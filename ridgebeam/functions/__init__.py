"""Column expressions for parsing dates, numbers, IDs and CSV fields from raw text."""
