"""Pack tokenized documents into windows that are as equally full as possible.

Where best fit fills one sequence after the other and leaves the last ones short, this packing splits the pieces of a
block over a number of windows at once, by Karmarkar and Karp's differencing.  Every piece starts as a partial
partition of its own: its length in one window, nothing in the others.  The two partitions with the largest
imbalance are merged again and again, the fullest windows of one with the emptiest of the other, so the imbalances
cancel out.  The number of windows starts at the least that could hold all tokens, and rises whenever a window is
over capacity.

Documents may be cut.  A piece is as long as a window, or half, a quarter or an eighth of it, and only a rest below
that has an odd length.  The rests are what levels the windows.

Blocks of pieces are packed apart from each other, each by one task; a block has a bounded number of tokens and of
pieces, whichever documents they come from.

Defined cases: a NULL or empty text is its end mark alone; repeated rows are packed each for itself; an empty table
gives an empty result.
"""

from __future__ import annotations

import heapq
import math
import os
from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.packing import tokenized_pieces
from emporium.llm.tables import read_table, settled

BLOCK_TOKENS, BLOCK_PIECES = 1_000_000, 20_000
#: The shortest of the even pieces, as a share of a window.
SMALLEST_EVEN = 8
#: Windows are kept as length << NUMBER_BITS | number, so that they sort by length.
NUMBER_BITS = 32


def piece_starts(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin: whole windows, then even shares of one, then the rest."""
    starts = list(range(0, tokens, capacity))
    rest, share = tokens - starts[-1], 2
    while rest < capacity and share <= SMALLEST_EVEN:
        if rest > capacity // share:
            starts.append(starts[-1] + capacity // share)
            rest -= capacity // share
        share *= 2
    return starts


def differenced(lengths: list[int], windows: int) -> list[list[int]]:
    """``lengths`` by number, split over at most ``windows`` windows of nearly equal sums."""
    number = (1 << NUMBER_BITS) - 1
    # What was merged into a window, by its number; pieces have the first numbers and no parts.
    parts: list[tuple[int, int]] = []
    # A partition lists its windows that hold something, the emptiest first.
    heap = [(-length, i, [length << NUMBER_BITS | i]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, large = heapq.heappop(heap)
        _, order, small = heap[0]
        if len(large) < len(small):
            large, small = small, large
        # The fullest windows of the small partition meet the empty ones of the large one, then its emptiest.
        shared = max(0, len(small) - (windows - len(large)))
        merged = small[shared:]
        for x, y in zip(large, reversed(small[:shared])):
            merged.append((x >> NUMBER_BITS) + (y >> NUMBER_BITS) << NUMBER_BITS | len(lengths) + len(parts))
            parts.append((x & number, y & number))
        rest = large[shared:]
        if len(merged) < 8:
            for window in merged:
                insort(rest, window)
        else:
            rest = sorted(rest + merged)
        least = rest[0] >> NUMBER_BITS if len(rest) == windows else 0
        heapq.heapreplace(heap, (least - (rest[-1] >> NUMBER_BITS), order, rest))

    def pieces(window: int) -> list[int]:
        found, open_ = [], [window]
        while open_:
            one = open_.pop()
            if one < len(lengths):
                found.append(one)
            else:
                open_ += parts[one - len(lengths)]
        return found

    return [pieces(window & number) for _, _, partition in heap for window in partition]


def equal_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """``lengths`` by number, in windows of up to ``capacity``; as few as differencing can fill."""
    windows = math.ceil(sum(lengths) / capacity)
    while True:
        found = differenced(lengths, windows)
        excess = sum(max(0, sum(lengths[i] for i in window) - capacity) for window in found)
        if not excess:
            return found
        windows += math.ceil(excess / capacity)


def pack_blocks(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (length, block and more) with sequence_id and offset instead of block."""

    def pack(block: pa.Table) -> pa.Table:
        lengths = np.array(block.column("length"))
        full, open_ = np.flatnonzero(lengths == capacity), np.flatnonzero(lengths < capacity)
        windows = [open_[window] for window in equal_windows(lengths[open_].tolist(), capacity)] if len(open_) else []
        windows += [full[i : i + 1] for i in range(len(full))]
        order = np.concatenate(windows)
        sequence = np.repeat(np.arange(len(windows)), [len(window) for window in windows])
        offset = np.concatenate([np.cumsum(lengths[window]) - lengths[window] for window in windows])
        first = block.column("block")[0].as_py() << NUMBER_BITS
        packed = block.drop_columns(["block"]).take(pa.array(order))
        return packed.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    kept = pieces.drop("block").schema
    return pieces.groupBy("block").applyInArrow(pack, kept.add("sequence_id", "long").add("offset", "long"))


def pack_equal_windows(
    docs: DataFrame,
    tokenizer_file: str,
    id: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    keep_ids: bool = True,
    special_names: bool = False,
) -> DataFrame:
    """One row per piece: ``id``, start, length, ids_crc32, doc_tokens, sequence_id, offset, and the token ids if wanted.

    ``tokenizer_file`` is read here and sent to the tasks; it needs to exist on this machine only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    pieces = tokenized_pieces(texts, definition, lambda tokens: piece_starts(tokens, capacity), special_names).select(
        "id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"),
        F.monotonically_increasing_id().alias("row"), *(["ids"] if keep_ids else []),
    )
    pieces = settled(pieces)
    size = pieces.agg(F.sum("length").alias("tokens"), F.count("*").alias("pieces")).first()
    blocks = 1 + max((size["tokens"] or 0) // BLOCK_TOKENS, size["pieces"] // BLOCK_PIECES)
    packed = pack_blocks(pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).drop("row"), capacity)
    return packed.withColumnRenamed("id", id)


def window_packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in evenly filled windows of 2048 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_equal_windows(read_table(spark, folder, "documents"), file, keep_ids=False, special_names=True)
