"""Garment classification from photos."""
