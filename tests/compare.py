"""Helpers to compare Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import datetime as dt


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, expected) -> None:
    got = rows(df.collect())
    exp = rows(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
