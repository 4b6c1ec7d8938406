"""Generic DataFrame transformations that are independent of any particular table.

Each is designed for skewed data, where a single key or value may account for a large share of rows.
"""
