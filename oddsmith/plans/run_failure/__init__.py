"""Failure prediction for report runs."""
