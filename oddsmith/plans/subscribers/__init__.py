"""Churn prediction for telecom subscribers."""
