"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import math


def norm(value, digits: int = 6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value + 1e-9, digits)
    return value


def bag(rows, digits: int = 6) -> collections.Counter:
    """Rows as a multiset, floats rounded so that summation order does not matter."""
    return collections.Counter(tuple(norm(v, digits) for v in row) for row in rows)


def close(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
