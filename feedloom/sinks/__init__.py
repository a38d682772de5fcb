"""Sinks for staging and curated tables."""
