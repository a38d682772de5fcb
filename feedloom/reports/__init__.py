"""Sync audits and business reports on the loaded data."""
