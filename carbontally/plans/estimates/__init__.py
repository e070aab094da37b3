"""Sketches, samples, forecasts and imputations."""
