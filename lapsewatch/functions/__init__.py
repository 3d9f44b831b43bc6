"""Column expressions for date logic, text cleaning and HTML."""
