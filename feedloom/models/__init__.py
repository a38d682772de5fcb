"""Models trained on the curated data."""
