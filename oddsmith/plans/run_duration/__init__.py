"""Predict the duration of a report's next run."""
