"""Data quality audits for feeds, lookup tables and loads."""
