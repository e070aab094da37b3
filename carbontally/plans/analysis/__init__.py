"""Analytical queries on emissions hotspots, trends and reduction scenarios."""
