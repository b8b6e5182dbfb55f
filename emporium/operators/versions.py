"""Choosing one row per key among landed versions.

Landed tables accumulate every version of a row: a record re-sent in a later
drop, a file loaded twice after a crash, a line exported twice.  The newest
version wins: the greatest ``run_date``, then the greatest ``ingested_at``,
and among rows still tied the smallest remaining columns, compared as text
in column order with NULL first, so the choice never depends on file or
partition order.

The choice is a ``row_number() = 1`` window.  Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
one row per key: a key holding a large share of the rows costs no more
shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEWEST_FIRST = ("run_date", "ingested_at")


def first_by_ordering(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``ordering`` (NULL keys form one group)."""
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def newest_version(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str] = NEWEST_FIRST,
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the newest version, ties broken by the smallest text.

    ``tie_columns`` defaults to every other column in table order, which makes
    the result a deterministic function of the rows.
    """
    if tie_columns is None:
        tie_columns = [c for c in df.columns if c not in keys and c not in newest_first]
    ordering = [F.col(c).desc_nulls_last() for c in newest_first]
    ordering += [F.col(c).cast("string").asc_nulls_first() for c in tie_columns]
    return first_by_ordering(df, keys, ordering)


def oldest_version(
    df: DataFrame,
    keys: Sequence[str],
    oldest_first: Sequence[str] = NEWEST_FIRST,
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the first landed version (smallest run, then ingest)."""
    if tie_columns is None:
        tie_columns = [c for c in df.columns if c not in keys and c not in oldest_first]
    ordering = [F.col(c).asc_nulls_last() for c in oldest_first]
    ordering += [F.col(c).cast("string").asc_nulls_first() for c in tie_columns]
    return first_by_ordering(df, keys, ordering)
