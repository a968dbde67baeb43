"""Expressions that build sorted name lists from pre-aggregated name counts.

Groups of tied areas can be very large (one level may hold a third of a
year's rows), so operators never collect raw rows.  They first count rows per
``(group, name)`` with a map-side combined aggregate and collect only the
distinct ``(name, n)`` pairs; the list with one entry per row is expanded from
those pairs as the very last step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_count(name: str = "country", count: str = "n") -> Column:
    """A ``struct(name, n)`` element for :func:`expand_sorted`."""
    return F.struct(F.col(name).alias("name"), F.col(count).alias("n"))


def expand_sorted(pairs: Column) -> Column:
    """``array<struct<name, n>>`` to a name list sorted in binary order.

    Each name is repeated ``n`` times; NULL names are left out.
    """
    kept = F.filter(pairs, lambda p: p["name"].isNotNull())
    ordered = F.array_sort(kept)
    return F.flatten(
        F.transform(ordered, lambda p: F.array_repeat(p["name"], p["n"].cast("int")))
    )


def distinct_sorted(pairs: Column) -> Column:
    """``array<struct<name, n>>`` to its distinct non-NULL names, sorted."""
    kept = F.filter(pairs, lambda p: p["name"].isNotNull())
    return F.array_sort(F.transform(kept, lambda p: p["name"]))
