"""Queries that load the warehouse from the raw tables and return the resulting tables."""
