"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_name(ts: Column) -> Column:
    """English full month name (``January`` ... ``December``) without the year."""
    return F.date_format(ts, "MMMM")


def closed_days(report_date: Column, as_of) -> Column:
    """Predicate for days before ``as_of``: drops the partial day, future days and NULL dates."""
    return report_date < F.lit(as_of)


def wall_clock(ts) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, independent of any time zone.

    Built from text: a ``datetime`` literal would pass through the Python
    process's and the session's time zones on its way to the JVM.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
