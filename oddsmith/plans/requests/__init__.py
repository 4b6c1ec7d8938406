"""Handling and analysis of requests sent to the prediction services."""
