"""Column expressions for dates, numbers, locations and XML text."""
