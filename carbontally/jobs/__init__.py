"""Jobs that modify the warehouse: loads, restatements and report publishing."""
