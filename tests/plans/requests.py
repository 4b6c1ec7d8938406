"""Python reference parsing for edge-case requests."""

import json


def as_number(value) -> float:
    """Cast a number or boolean to float, returning 0.0 for any other type."""
    return float(value) if isinstance(value, int | float) else 0.0
