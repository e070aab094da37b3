"""Models for imputing data missing from the feeds."""
