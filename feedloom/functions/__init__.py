"""Column expressions for strings, numbers, timestamps and nested values in feed data."""
