"""Readers and writers for input tables, CSV and JSON files, image directories and job outputs."""
