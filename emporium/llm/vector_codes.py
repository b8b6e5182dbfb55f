"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry of its codebook.

The codebooks are fitted to all vectors by rounds of Lloyd's method: assign every part to its nearest entry, then
move each entry to the mean of its parts.  Components are integers, so distances and means are exact and
the codes don't depend on how rows are spread over tasks.

Each round stores every part's entry and exact distance.  In the next one a part whose entry didn't move compares only
the entries that did with the stored distance: all others lost to its entry before and still do.  Parts whose entry
moved look at the whole codebook.  Of equally near entries the lowest always wins.

Only codebooks reach the driver, a number of entries that the caller sets.  The state of a round is a table in
the cluster's shared folder, so a lost executor costs its tasks of one round.

Defined cases: vectors that are NULL or empty, or hold a NULL, infinite or NaN component, are dropped; rows with a
NULL id or repeated rows are coded like all others; fewer vectors than entries give shorter codebooks; NULL labels
count as one label; an empty table gives an empty result.  Vectors of unequal length, or of one that the parts don't
divide, raise an error, as do components of 2^16 and more, whose squares would not be exact.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import read_table
from emporium.sources.lake import shared_folder

SCALE = 1024
#: Integers up to here have exact squares and sums of squares, in floating point as long as they stay below ``FAST``.
LARGEST, FAST = 1 << 26, 1 << 22
#: Rows of one label are joined with its sum by so many tasks.
LABEL_SHARES = 16


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (id, label, vector) with integer components, without those that have none or a part missing."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.filter(F.size("vector") > 0).filter(usable).select("id", "label", scaled.alias("components"))


def lists(column: pa.Array, width: int) -> np.ndarray:
    """The lists of ``column`` as rows of ``width`` numbers."""
    if (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError(f"all vectors need {width} components")
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact, one row per point and one column per entry."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if largest < FAST and points.shape[1] <= 128 else np.int64
    products = (points.astype(kind) @ entries.T.astype(kind)).astype(np.int64)
    return (points**2).sum(1)[:, None] - 2 * products + (entries**2).sum(1)


def reassigned(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, own: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its distance, from those before some entries ``moved``.

    ``own`` is -1 for points that have no entry yet.
    """
    own, distance = own.copy(), distance.copy()
    rescan = (own < 0) | moved[own]
    if rescan.any():
        found = squared_distances(points[rescan], entries)
        own[rescan] = found.argmin(1)
        distance[rescan] = found.min(1)
    rest, active = np.flatnonzero(~rescan), np.flatnonzero(moved)
    if len(rest) and len(active):
        found = squared_distances(points[rest], entries[active])
        best, nearest = active[found.argmin(1)], found.min(1)
        closer = (nearest < distance[rest]) | ((nearest == distance[rest]) & (best < own[rest]))
        own[rest[closer]], distance[rest[closer]] = best[closer], nearest[closer]
    return own, distance


def assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` (id, label, components, entries, distances) after one more assignment.

    ``books`` has the components of each part's entries, ``moved`` whether each entry differs from the round before.
    """
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = lists(batch.column("components"), parts * width).reshape(-1, parts, width)
            if np.abs(points).max(initial=0) >= LARGEST:
                raise ValueError(f"components need to stay below {LARGEST // SCALE}")
            own, distances = lists(batch.column("entries"), parts), lists(batch.column("distances"), parts)
            for i in range(parts):
                own[:, i], distances[:, i] = reassigned(points[:, i], books[i], moved[i], own[:, i], distances[:, i])
            ends = pa.array(np.arange(len(own) + 1) * parts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("id", "label", "components")),
                    pa.ListArray.from_arrays(ends, pa.array(own.ravel(), pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(distances.ravel(), pa.int64())),
                ],
                ["id", "label", "components", "entries", "distances"],
            )

    return state.mapInArrow(assign, state.schema)


def means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry at the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            points = lists(batch.column("components"), parts * width).reshape(-1, width)
            slots = (lists(batch.column("entries"), parts) + np.arange(parts) * entries).ravel()
            order = np.argsort(slots, kind="stable")
            used, first = np.unique(slots[order], return_index=True)
            if len(used):
                sums[used] += np.add.reduceat(points[order], first)
                counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        ends = pa.array(np.arange(len(used) + 1) * width, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.ListArray.from_arrays(ends, pa.array(sums[used].ravel()))],
            ["slot", "n", "sums"],
        )

    totals = (
        state.select("components", "entries")
        .mapInArrow(summed, "slot long, n long, sums array<long>")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    )
    found = books.copy().reshape(-1, width)
    for row in totals.collect():  # one row per entry at most
        found[row["slot"]] = [total // row["n"] for total in row["sums"]]
    return found.reshape(books.shape)


def first_entries(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as codebooks."""
    rows = vectors.orderBy(F.col("id").asc_nulls_last(), "components").select("components").limit(entries).collect()
    if not rows:
        return np.zeros((parts, 0, 0), np.int64)
    if any(len(row["components"]) != len(rows[0]["components"]) for row in rows):
        raise ValueError(f"all vectors need {len(rows[0]['components'])} components")
    found = np.array([row["components"] for row in rows], np.int64)
    if found.shape[1] % parts:
        raise ValueError(f"{parts} parts don't divide vectors of {found.shape[1]} components")
    return found.reshape(len(found), parts, -1).swapaxes(0, 1)


def fitted(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """All ``vectors`` (id, label, vector) with entries and distances under the codebooks after ``rounds``, and these.

    The codebooks have the axes part, entry and position within the part.
    """
    spark = vectors.sparkSession
    base = f"{shared_folder(spark)}/vector-codes-{uuid.uuid4().hex[:12]}"
    none_yet = F.array_repeat(F.lit(-1), parts).alias("entries"), F.array_repeat(F.lit(0).cast("long"), parts).alias("distances")
    state = integer_vectors(vectors).select("id", "label", "components", *none_yet)
    books = first_entries(state, parts, entries)
    if not books.size:
        return state, books
    moved = np.ones(books.shape[:2], bool)
    for number in range(rounds + 1):
        path = f"{base}/round-{number}"
        assigned(state, books, moved).write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        if number < rounds:
            before, books = books, means(state, books)
            moved = (before != books).any(axis=2)
    return state, books


def encode_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", **options
) -> tuple[DataFrame, np.ndarray]:
    """One row per usable vector: ``id``, ``label``, code (the entry of each part) and error; and the codebooks."""
    columns = [F.col(name).alias(role) for name, role in ((id, "id"), (label, "label"), (vector, "vector"))]
    state, books = fitted(vectors.select(*columns), **options)
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    return state.select(F.col("id").alias(id), F.col("label").alias(label), F.col("entries").alias("code"), error.alias("error")), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` (label, error and more) with label_error, the sum over the rows of the same label.

    The sums are few; each is joined by several tasks, as one label may hold a large share of all rows.
    """
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))))
    share = F.pmod(F.xxhash64(*coded.columns), F.lit(LABEL_SHARES)).cast("int")
    return (
        coded.withColumn("_share", share)
        .join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("_share") == F.col("share")))
        .select(*coded.columns, "label_error")
    )


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every usable embedding, with a digest of the codebooks."""
    coded, books = encode_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return with_label_errors(coded.withColumn("code", code)).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
