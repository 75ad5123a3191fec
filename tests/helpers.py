"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples, decimals and doubles rounded to six places."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_order)


def assert_same_rows(expected, actual) -> None:
    """Equal as multisets, with a relative tolerance of 1e-6 on numbers."""
    exp, act = normalized(expected), normalized(actual)
    assert len(exp) == len(act), f"{len(exp)} expected rows, {len(act)} actual"
    for e, a in zip(exp, act):
        for x, y in zip(e, a):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(x)), (e, a)
            else:
                assert x == y, (e, a)
