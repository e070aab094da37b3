"""Queries that enrich raw records with timestamps, distances and emissions."""
