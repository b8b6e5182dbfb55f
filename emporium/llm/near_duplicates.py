"""Near-duplicate documents: similarity sketches, banding, and a check of every link on full sets.

A document is the set of its word shingles, and two documents are linked if the sets' Jaccard similarity
reaches a threshold.

1. Equal sets fall together, so a group of copies costs as much as one document.
2. Each different set gets a sketch (see :mod:`emporium.llm.sketch`), cut into 32 bands of 5 values.  Sets of
   similarity 0.8 share a band with a probability above 0.999996.
3. Sets that share a band are compared in full.  A bucket is split into cells of bounded size, so that a hot
   one spreads over many tasks.  Within a cell no pairs are formed: sets are looked up in an index of the
   cell's shingles, and only links that join two groups leave it.
4. Links are followed to their ends, and a document's component is the smallest id that it can reach.

Defined cases: a NULL text, or one without words, has an empty set and is linked with nothing; a text with
fewer words than a shingle is one shingle; rows that repeat an id are told apart by their text, each in the
component of its own text; of rows that repeat id and text one is kept, whichever their other columns; rows with
a NULL id can't be named, take no part and are kept; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.sketch import band_keys, shingle_sets, sketches
from emporium.llm.tables import read_table, settled
from emporium.llm.words import BLANK_SEPARATED, find_words, in_small_blocks

BANDS, ROWS = 32, 5
#: Shingles that are compared in one cell, at most (a cell holds two documents at least).
CELL_SHINGLES = 1_000_000


def sketched(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` (id, text) to id, n_shingles, set_key (equal for equal sets) and bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_small_blocks(batches, "text"):
            sets = shingle_sets(find_words(block.column("text"), BLANK_SEPARATED), shingle_words)
            keys = band_keys(sketches(sets, BANDS * ROWS), BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([k if len(s) else None for k, s in zip(keys, sets)], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_key", "bands"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n_shingles long, set_key binary, bands array<long>")


def joining_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets, just enough to connect all sets that similar pairs connect.

    A set is compared with all others at once through an index of shingles.  Members of the largest group
    needn't be asked: a link that leads out of it is found from its other end.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    group, open_ = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        waiting = np.flatnonzero(open_ & (group != np.bincount(group).argmax()))
        if not len(waiting):
            return
        one = waiting[0]
        open_[one] = False
        low, high = (np.searchsorted(shingles, sets[one], side) for side in ("left", "right"))
        spans = high - low
        at = np.arange(spans.sum()) + np.repeat(low - np.cumsum(spans) + spans, spans)
        common = np.bincount(owners[at], minlength=len(sets))
        similar = 100 * common >= percent * (sizes + sizes[one] - common)
        joined, first = np.unique(group[similar], return_index=True)
        for other, label in zip(np.flatnonzero(similar)[first], joined):
            if label != group[one]:
                yield int(one), int(other)
        group[np.isin(group, joined)] = group[one]


def compared(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links a, b between the documents of each cell; ``members`` has bucket, cell, id and text."""

    def links(cell: pa.Table) -> pa.Table:
        ids = cell.column("id")
        sets = shingle_sets(find_words(cell.column("text").combine_chunks(), BLANK_SEPARATED), shingle_words)
        found = np.array(list(joining_links(sets, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids.take(pa.array(found[:, 0])), "b": ids.take(pa.array(found[:, 1]))})

    kind = members.schema["id"].dataType.simpleString()
    return members.groupBy("bucket", "cell").applyInArrow(links, f"a {kind}, b {kind}")


def cells(classes: DataFrame) -> DataFrame:
    """Where each set must be compared: bucket, cell, id.  ``classes`` has id, n_shingles and bands."""
    placed = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    # Similar sets share many bands; buckets with the same members are compared once.
    buckets = (
        placed.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.sum("n_shingles").alias("shingles"),
            F.bit_xor(F.xxhash64("id")).alias("x"),
            F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
        )
        .filter("n > 1")
        .groupBy("n", "shingles", "x", "y")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(2 * F.col("shingles") / CELL_SHINGLES).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("id", F.lit(2)), "parts").cast("int")
    partners = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    return (
        placed.join(buckets, "bucket")
        .withColumn("part", part)
        .select("bucket", "id", "part", F.explode(partners).alias("partner"))
        .select("bucket", F.struct(F.least("part", "partner"), F.greatest("part", "partner")).alias("cell"), "id")
    )


def _named(docs: DataFrame, id: str, text: str) -> Column:
    """What tells documents apart: id and text_key."""
    named = F.struct(docs[f"`{id}`"].alias("id"), F.xxhash64(docs[f"`{text}`"]).alias("text_key"))
    # Fields that may be NULL, as in the sketches: joins of equal types share one shuffle of the texts.
    return named.cast(f"struct<id: {docs.schema[id].dataType.simpleString()}, text_key: bigint>")


def grouped(docs: DataFrame, id: str, text: str, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with an id: id (with text_key), n_shingles, component (its smallest id), kept."""
    if percent < 80:
        raise ValueError("the bands find similarities of 80 percent and more")
    texts = docs.select(_named(docs, id, text).alias("id"), F.col(text).alias("text")).filter("id.id is not null")
    sets = settled(sketched(texts, shingle_words).withColumn("at", F.monotonically_increasing_id()))
    classes = sets.filter("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("id", "at", "n_shingles", "bands")).alias("c"))
    members = cells(classes.select("c.*")).join(texts.dropDuplicates(["id"]), "id")
    groups = connected_components(compared(members, shingle_words, percent))
    found = (
        classes.select("set_key", F.col("c.id").alias("node"), F.col("c.at").alias("first"))
        .join(groups, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component"), "first")
    )
    component = F.coalesce("component", "id")
    kept = (F.col("id") == component) & (F.col("at") == F.coalesce("first", "at"))
    return sets.join(found, "set_key", "left").select("id", "n_shingles", component.alias("component"), kept.alias("kept"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document with an id: ``id``, n_shingles, component_id, kept (it is the first of its component)."""
    return grouped(docs, id, text, **options).select(
        F.col("id.id").alias(id), "n_shingles", F.col("component.id").alias("component_id"), "kept"
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    gone = grouped(docs, id, text, **options).filter("not kept")
    # A row that isn't kept, but has the id and text of its component, repeats the row that is.
    gone = gone.select("id.*", (F.col("id") == F.col("component")).alias("repeats")).distinct()
    rows = docs.select(F.struct("*").alias("row"), _named(docs, id, text).alias("named")).select("row", "named.*")
    number = F.row_number().over(Window.partitionBy("id", "text_key").orderBy("id", "text_key"))
    return (
        rows.join(gone, ["id", "text_key"], "left")
        .withColumn("number", number)
        .filter("repeats is null or (repeats and number = 1)")
        .select("row.*")
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share 80 percent of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
