"""Loan default prediction."""
