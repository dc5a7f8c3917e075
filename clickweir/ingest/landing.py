"""Helpers for splitting delivered events by landing date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import DAY, utc_date

_EPOCH_DATE = dt.date(1970, 1, 1)


def get_last_landing_date(events: DataFrame) -> dt.date:
    """Return the latest UTC date of ``landed_at``, or the epoch date if there are no events."""
    return events.agg(utc_date(F.max("landed_at"))).first()[0] or _EPOCH_DATE


def utc_start_of_day(date: dt.date) -> Column:
    """Return the timestamp at the start of ``date`` in UTC."""
    return F.timestamp_seconds(F.lit((date - _EPOCH_DATE).days * DAY))


def landed_before(date: dt.date) -> Column:
    """Return a predicate on the raw ``landed_at`` column, so Parquet predicate pushdown can skip whole files."""
    return F.col("landed_at") < utc_start_of_day(date)
