"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month_start(ts: Column, session_time_zone: str) -> Column:
    """The first instant (UTC) of the calendar month, in UTC, holding ``ts``.

    ``date_trunc`` works in the session time zone, so the instant is first
    shifted so that its wall clock in that zone reads the UTC wall clock,
    truncated, and shifted back.  With a UTC session both shifts are no-ops.
    """
    if session_time_zone in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.date_trunc("month", ts)
    shifted = F.to_utc_timestamp(ts, session_time_zone)
    return F.from_utc_timestamp(F.date_trunc("month", shifted), session_time_zone)
