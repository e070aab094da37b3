"""Queries for the published reports and the dashboard panels."""
