"""Greenhouse gas accounting for business travel and IT purchases, built on Spark."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
