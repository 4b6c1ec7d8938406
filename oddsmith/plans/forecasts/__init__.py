"""Run forecasts computed directly from the platform tables, and forecast audits."""
