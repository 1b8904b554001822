"""Analytics functions that take a shop's tables and return a DataFrame."""
