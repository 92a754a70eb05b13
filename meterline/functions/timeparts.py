"""Time arithmetic on time-zone-free timestamps and file-name periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minute boundaries crossed from pickup to dropoff, as a bigint.

    10:00:50 -> 10:01:10 is 1, the reverse is -1; NULL if either is NULL.  The
    difference is taken on calendar days plus minute-of-day, so no time zone
    is involved.
    """
    a, b = _as_col(pickup), _as_col(dropoff)
    minute_of_day_a = F.hour(a) * 60 + F.minute(a)
    minute_of_day_b = F.hour(b) * 60 + F.minute(b)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("bigint")
    return days * 1440 + (minute_of_day_b - minute_of_day_a).cast("bigint")


def duration_minutes_sql(pickup: str, dropoff: str) -> str:
    """The same duration as a SQL expression over two arguments."""
    return (
        f"CAST(datediff(to_date({dropoff}), to_date({pickup})) AS BIGINT) * 1440 + "
        f"CAST((hour({dropoff}) * 60 + minute({dropoff})) - (hour({pickup}) * 60 + minute({pickup})) AS BIGINT)"
    )


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(_as_col(ts), "month")


def day_range(first: str, last: str, ts: Column | str) -> Column:
    """``first <= date(ts) <= last`` written as a timestamp range, so Parquet can skip row groups."""
    ts = _as_col(ts)
    return (ts >= F.lit(first).cast("timestamp_ntz")) & (
        ts < F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    )


def in_window(ts: Column | str, start: str, end: str) -> Column:
    """Half-open window ``start <= ts < end`` on NTZ literals."""
    ts = _as_col(ts)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def file_service(source_file: Column | str) -> Column:
    """Service named by a monthly file: the prefix before ``_tripdata_``."""
    return F.regexp_extract(_as_col(source_file), r"^(.*)_tripdata_", 1)


def file_month(source_file: Column | str) -> Column:
    """First day of the ``yyyy-MM`` month named in a monthly file name."""
    ym = F.regexp_extract(_as_col(source_file), r"_tripdata_([0-9]{4}-[0-9]{2})", 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01"))))


def file_name(service: str, month_label: Column, ext: str) -> Column:
    """``<service>_tripdata_<yyyy-MM><ext>``."""
    return F.concat(F.lit(f"{service}_tripdata_"), month_label, F.lit(ext))


def ntz_literal(value) -> Column:
    """A time-zone-free timestamp literal from a Python datetime, independent of any zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
