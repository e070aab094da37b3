"""Storage readers and writers."""
