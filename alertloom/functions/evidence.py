"""Evidence columns of window alerts: rounding, labels and window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_observed(value: Column) -> Column:
    """Two decimals with ties towards positive infinity, in double arithmetic.

    ``floor(x * 100 + 0.5) / 100``: -0.125 gives -0.12 and 20.004 gives 20.0.
    Spark's ``round`` rounds half away from zero, which differs on negative
    ties, so it is not used. NaN and infinities pass through unchanged.
    """
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), value).otherwise(
        F.floor(value * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)
    )


def source_label(dimension_values: Column, topic: Column) -> Column:
    """Dimension values joined by '/', or the topic when there are none."""
    return F.when(F.size(dimension_values) > 0, F.concat_ws("/", dimension_values)).otherwise(topic)


def utc_iso(ts: Column) -> Column:
    """ISO-8601 UTC text ending in 'Z', fractional seconds only when non-zero.

    Independent of the session time zone: the instant is formatted from its
    epoch microseconds.
    """
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    frac = (micros - secs * F.lit(1_000_000)).cast("long")
    base = F.date_format(F.to_utc_timestamp(F.timestamp_seconds(secs), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
    frac_txt = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(base, F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), frac_txt)), F.lit("Z"))
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of ``ts`` in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
