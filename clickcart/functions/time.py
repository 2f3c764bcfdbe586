"""Calendar truncation of zone-less timestamps.

Truncation goes through the date, so the result never depends on the
session time zone and stays a zone-less timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(c: Column | str) -> Column:
    """First instant of the value's calendar day."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First instant of the value's calendar month."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")
