"""Weighted rendezvous hashing of records over shards.

Every shard draws a score from the record's key, and the record goes to the shard with the lowest
score.  A shard's score depends on nothing but the key and the shard itself, so one more shard takes
its records from all others and moves no record between the old ones.  With weights ``w`` a shard
receives ``w / sum(w)`` of the records.

Defined cases: a NULL key is a key like any other; a NULL text has no bytes; repeated rows go to the
same shard, each with a slot of its own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.tables import free_name, read_table

EIGHT_EQUAL_SHARDS = (1.0,) * 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that ``key`` belongs to."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        scores.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*scores))["shard"]


def assign_shards(
    docs: DataFrame,
    weights: Sequence[float] = EIGHT_EQUAL_SHARDS,
    added_weight: float = 1.0,
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = 20_000,
) -> DataFrame:
    """Place each record: ``key``, size, text_crc32, shard, slot, grown_shard.

    ``slot`` numbers the records of a shard from 0 without gaps.  Records are numbered within blocks
    of about ``block_rows`` and the blocks laid end to end, so no task sorts a whole shard.
    ``grown_shard`` is the shard after one more shard of ``added_weight`` joins.
    """
    blocks = max(1, math.ceil(docs.select(key).count() / (len(weights) * block_rows)))
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), (*weights, added_weight)).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks)).cast("int").alias("block"),
    )
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "block").orderBy("key", "size", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "block"])
        .select(
            F.col("key").alias(key), "size", "text_crc32", "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard",
        )
    )


def write_shards(docs: DataFrame, path: str, weights: Sequence[float] = EIGHT_EQUAL_SHARDS, key: str = "doc_id") -> str:
    """Write ``docs`` under ``path`` with one folder per shard; returns the folder column's name."""
    name = free_name(docs, "shard")
    docs.withColumn(name, rendezvous_shard(F.col(key), weights)).write.partitionBy(name).parquet(path)
    return name


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard all documents by their id over eight equal shards."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
