"""Churn prediction for platform users."""
