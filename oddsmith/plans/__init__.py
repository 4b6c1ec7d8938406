"""Job definitions, with one package per product or dataset.

In each package, `sql.py` contains DuckDB reference queries for the jobs with exact expected
results. The tests compare job output against those queries.
"""
