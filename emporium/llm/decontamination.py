"""Find benchmark text in training documents, and cut it out.

A benchmark item is searched as windows of ten consecutive words; an item of fewer words is one window.  Every
shard of documents, a few megabytes of text, becomes one FM-index (see :mod:`emporium.llm.fm_index`), in which
all windows are searched at once.  Their occurrences are merged into spans of words.

The items are the query set: they go to all tasks in blocks of ``ITEM_BYTES``, one block after the other.

Defined cases: a NULL text, or one without words, has no hits and no windows; a window that several items
share counts for each; items with a NULL id mark words but aren't listed; repeated rows are treated alike; empty
tables are allowed on both sides.  All columns of the documents pass through, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from emporium.llm.fm_index import FMIndex
from emporium.llm.tables import read_table
from emporium.llm.words import ALPHANUMERIC, find_words, in_small_blocks, text_bytes

WINDOW = 10
ITEM_BYTES = 4 << 20
#: Stands for words that no item has, and for the border between two documents.
FOREIGN = 1


class Phrases:
    """The distinct windows of a block of items, as symbols over the items' own words."""

    def __init__(self, texts: pa.Array):
        words = find_words(texts, ALPHANUMERIC)
        self.vocabulary = np.unique(words.hashes)
        symbols = np.searchsorted(self.vocabulary, words.hashes) + FOREIGN + 1
        rows, owners = [np.zeros((0, WINDOW), np.int64)], []
        for item, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
            if high > low:
                own = np.pad(symbols[low:high], (0, max(0, WINDOW - (high - low))))
                rows.append(np.lib.stride_tricks.sliding_window_view(own, WINDOW))
                owners += [item] * len(rows[-1])
        self.windows, window = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        order = np.argsort(window.ravel(), kind="stable")
        self.owners = np.array(owners, np.int64)[order]
        self.first_owner = np.searchsorted(window.ravel()[order], np.arange(len(self.windows) + 1))

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.full(len(hashes), FOREIGN)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + FOREIGN + 1, FOREIGN)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``low[i]`` to ``high[i]``, end to end."""
    n = high - low
    return np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


def search_shard(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[np.ndarray]]:
    """Per text: the number of words, the spans of words inside windows, and the items that own these."""
    words = find_words(texts, ALPHANUMERIC)
    first = words.first
    symbols = np.insert(phrases.symbols(words.hashes), first[:-1], FOREIGN)
    word = np.insert(np.arange(len(words.hashes)), first[:-1], -1)
    # One mark is enough for a run of words that no item has.
    kept = np.append(True, (symbols[1:] != FOREIGN) | (symbols[:-1] != FOREIGN))
    index, word = FMIndex(symbols[kept]), word[kept]
    low, high = index.search(phrases.windows, phrases.lengths)
    window = np.repeat(np.arange(len(low)), high - low)
    starts = word[index.locate(_ranges(low, high))]
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + phrases.lengths[window], -1)
    hit = np.cumsum(marks) > 0

    text = np.searchsorted(first, starts, "right") - 1
    seen = np.unique(np.stack([text, window], axis=1), axis=0)
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    items = [np.zeros(0, np.int64)] * len(texts)
    for one in np.unique(text):
        inside = np.concatenate([[False], hit[first[one] : first[one + 1]], [False]])
        spans[one] = [(int(a), int(b)) for a, b in np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)]
        own = seen[seen[:, 0] == one, 1]
        items[one] = np.unique(phrases.owners[_ranges(phrases.first_owner[own], phrases.first_owner[own + 1])])
    return np.diff(first), spans, items


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` as the column ``row``, with its text, n_words, spans (start and end in words) and items."""
    items = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    kind = items.schema["item"].dataType
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BYTES))
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    found = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(ArrayType(span)).alias("spans"), F.array().cast(ArrayType(kind)).alias("items"),
    )
    for number in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).toArrow()
        found = found.mapInArrow(_searching(block), found.schema)
    return found


def _searching(items: pa.Table):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(items.column("text").combine_chunks())
        names = items.column("item").to_pylist()
        for shard in in_small_blocks(batches, "text"):
            n_words, spans, found = search_shard(shard.column("text"), phrases)
            earlier = [[(s["start"], s["end"]) for s in x] for x in shard.column("spans").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in united(x + y)] for x, y in zip(earlier, spans)]
            listed = [x + [names[i] for i in y if names[i] is not None] for x, y in zip(shard.column("items").to_pylist(), found)]
            new = [pa.array(n_words, pa.int64()), pa.array(spans, shard.column("spans").type), pa.array(listed, shard.column("items").type)]
            yield pa.RecordBatch.from_arrays([shard.column("row"), shard.column("text"), *new], shard.schema.names)

    return search


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    one = pa.array([text])
    words, data = find_words(one, ALPHANUMERIC), text_bytes(one)[0]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : words.starts[start]].tobytes())
        at = words.ends[end - 1]
    return b"".join([*kept, data[at:].tobytes()]).decode()


def remove_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", **names) -> DataFrame:
    """``docs`` with all benchmark passages cut out of their text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_small_blocks(batches, "text"):
            texts = [
                without_words(t, [(s["start"], s["end"]) for s in spans]) if spans else t
                for t, spans in zip(block.column("text").to_pylist(), block.column("spans").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(texts, block.column("text").type)], ["row", "text"])

    found = find_benchmark_text(docs, items, text, **names).select("row", "text", "spans")
    clean = found.mapInArrow(cut, found.select("row", "text").schema)
    return clean.select(F.col("row").withField(f"`{text}`", F.col("text")).alias("row")).select("row.*")


def benchmark_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    items = F.sort_array(F.array_distinct(F.transform("items", lambda i: i.cast("string"))))
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
