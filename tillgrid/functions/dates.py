"""Conversions between month indexes, calendar dates and arrival timestamps.

Arrival timestamps have no time zone, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillgrid.model import MONTH, RECEIVED, SALE_DATE, PanelSpec


def arrival_day() -> Column:
    """Return the date on which a row was received."""
    return F.col(RECEIVED).cast("date")


def arrival_month() -> Column:
    """Return the first day of the calendar month in which a row was received."""
    return F.trunc(arrival_day(), "month")


def arrival_micros() -> Column:
    """Return the arrival timestamp in microseconds since the Unix epoch."""
    since_epoch = F.col(RECEIVED) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def received_before(cutoff: date, column: str = RECEIVED) -> Column:
    """Return whether a row was received before ``cutoff``. A plain date means midnight at the start of that day."""
    return F.col(column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def plausible_sale_year() -> Column:
    """Return the sale year, or null outside 1970 to 2099, so corrupt dates cannot create too many partitions."""
    return F.when(F.year(SALE_DATE).between(1970, 2099), F.year(SALE_DATE))


def closing_day(spec: PanelSpec, grace_days: int) -> Column:
    """Return the date at the start of which the row's month closes: ``grace_days`` after the next month begins."""
    return F.date_add(F.add_months(F.lit(spec.first_day), F.col(MONTH) + 1), grace_days)
