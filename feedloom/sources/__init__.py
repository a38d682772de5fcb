"""Readers for landed feeds, paginated API responses, spreadsheets and uploaded files."""
