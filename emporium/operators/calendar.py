"""A day-by-day calendar between two dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = "2016-01-01"
DEFAULT_END = "2025-12-31"


def date_spine(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, as ``date_key``.

    The row count is fixed by the two bounds, so the result is safe to
    broadcast into any join.
    """
    days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias("date_key"))
    return spark.range(days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_key")
    )


def months_between_rows(df: DataFrame, month_col: str) -> DataFrame:
    """Every first-of-month from the smallest to the largest ``month_col``.

    ``df`` holds first-of-month dates; the bounds are taken with one global
    aggregate and the months generated with ``sequence``.
    """
    bounds = df.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias(month_col)
    )
