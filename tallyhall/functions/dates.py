"""Day keys: ``yyyyMMdd`` integers, their calendar dates, and day spines.

A business day key is an integer such as ``20260312``. Arithmetic on days is done on ``DATE`` values and converted back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_FORMAT = "yyyyMMdd"
ISO_FORMAT = "yyyy-MM-dd"


def day_of_key(key: Column) -> Column:
    """Calendar date a key spells, NULL when it spells no real date."""
    return F.try_to_date(key.cast("string"), KEY_FORMAT)


def strict_day_of_key(key: Column) -> Column:
    """Calendar date a key spells; a key that spells no real date fails the job."""
    day = day_of_key(key)
    return F.when(key.isNull(), F.lit(None).cast("date")).when(day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit("not a yyyyMMdd day key: "), key.cast("string"))).cast("date")
    )


def key_of_day(day: Column) -> Column:
    return F.date_format(day, KEY_FORMAT).cast("int")


def iso_text(day: Column) -> Column:
    return F.date_format(day, ISO_FORMAT)


def iso_weekday(day: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(day) + F.lit(1)


def minute_of_day(ts: Column) -> Column:
    """Hours * 60 + minutes of the time of day; seconds ignored."""
    return F.hour(ts) * F.lit(60) + F.minute(ts)


def day_end(key: Column) -> Column:
    """Midnight after the business day, as a timestamp without zone."""
    return F.date_add(day_of_key(key), 1).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as a double, for timestamps without zone."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)


def date_spine(spark: SparkSession, first_day: int, last_day: int) -> DataFrame:
    """Every calendar day between two keys inclusive, one row each; empty when the range is reversed.

    The range is expanded on the executors with ``sequence``, so a long backfill does not build a list on the driver.
    """
    d1, d2 = day_of_key(F.lit(first_day)), day_of_key(F.lit(last_day))
    return (
        spark.range(1)
        .select(F.explode(F.when(d1 <= d2, F.sequence(d1, d2, F.expr("INTERVAL 1 DAY")))).alias("day"))
        .select(key_of_day(F.col("day")).alias("date_skey"))
    )
