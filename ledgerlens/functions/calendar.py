"""Calendar parts of an invoice timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English weekday names, Monday first; position + 1 is the ISO weekday number.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_no(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def weekday_name(ts: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), weekday_no(ts))


def year_month(ts: Column) -> Column:
    """Zero-padded ``yyyy-MM`` label."""
    return F.date_format(ts, "yyyy-MM")


def day_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def add_calendar_parts(df: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """Adds year, month, day, hour, day_of_week (English name) and date."""
    t = F.col(ts)
    return df.select(
        "*",
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        weekday_name(t).alias("day_of_week"),
        F.to_date(t).alias("date"),
    )


def parse_timestamp(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text to a zoneless timestamp; text that does not match the format raises."""
    return F.to_timestamp_ntz(text, F.lit(fmt))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a Python datetime, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
