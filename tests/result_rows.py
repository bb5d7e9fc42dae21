"""Comparable forms of result rows."""

from __future__ import annotations

import math
from datetime import timezone


def normalise(value, digits: int = 6):
    """A comparable form of a result value: floats rounded, NaN and infinities kept."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records, columns):
    out = [tuple(normalise(r[c]) for c in columns) for r in records]
    return sorted(out, key=repr)
