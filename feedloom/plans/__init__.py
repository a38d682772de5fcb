"""Sync jobs: one module per source system, each declaring the entities that it loads."""
