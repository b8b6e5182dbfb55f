"""Pack tokenized documents into training sequences of a fixed length, wasting as little as possible.

A document is its tokens and an end mark.  Only documents longer than a sequence are cut, into full pieces and a
rest.  How pieces combine depends on nothing but their lengths, so the plan is made from a histogram of at
most ``capacity`` counts, whatever the number of documents:

1. *Dominance reduction* (Martello and Toth).  For the largest piece, look for a small set of partners that no
   other choice can beat: a partner that fills the sequence exactly, the largest partner where no two fit, or
   a pair where no three fit.  Such a sequence belongs to some best packing, so it is fixed and its
   pieces leave the problem.  One decision holds for as many pieces as have these lengths.
2. *Best fit*, longest pieces first, packs the rest: each piece goes where it leaves least room.

The plan says which sequence and offset the n-th piece of a length takes.  Pieces are numbered in blocks, so a
length that a third of all pieces share is numbered by many tasks.

Defined cases: a NULL or empty text is its end mark alone; repeated rows are packed each for itself; an empty table
gives an empty result.
"""

from __future__ import annotations

import bisect
import math
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from emporium.llm.tables import read_table, settled
from emporium.llm.words import in_small_blocks

END_MARK = 1
#: Bytes of words and ids that a task remembers, what a word costs beside its letters and ids, and the longest word.
KNOWN_BYTES, WORD_BYTES, KNOWN_CHARS = 32 << 20, 160, 64
#: The small ones of the letters that have one lower-case form and never combine.
PLAIN_LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xDF, 0x100)) if chr(c) != "÷"]
#: Such letters, then punctuation other than the apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
BLOCK_PIECES = 50_000


class Placed(NamedTuple):
    """Pieces ``first`` to ``first + n`` of ``length``: ``each`` per sequence, from ``sequence`` and ``offset`` on."""

    length: int
    first: int
    n: int
    sequence: int
    offset: int
    each: int


class Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.taken = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.rows: list[Placed] = []

    def place(self, length: int, n: int, sequence: int, offset: int, each: int = 1) -> None:
        self.rows.append(Placed(length, int(self.taken[length]), n, sequence, offset, each))
        self.taken[length] += n
        self.left[length] -= n

    def fix(self, lengths: list[int]) -> None:
        """Give ``lengths`` sequences of their own, as many as there are pieces for."""
        n = min(int(self.left[x]) // lengths.count(x) for x in lengths)
        offset = 0
        for length in lengths:
            self.place(length, n, self.sequences, offset)
            offset += length
        self.sequences += n

    def largest(self, room: int, beside: tuple[int, ...] = ()) -> int:
        """The largest length up to ``room`` of which a piece is left beside those named; 0 if none."""
        for length in np.flatnonzero(self.left[: max(0, room) + 1])[::-1]:
            if self.left[length] > beside.count(int(length)):
                return int(length)
        return 0

    def smallest(self, beside: int) -> list[int]:
        """The lengths of the three smallest pieces but for one of length ``beside``."""
        found: list[int] = []
        for length in np.flatnonzero(self.left)[:4]:
            found += [int(length)] * min(3, int(self.left[length]) - int(length == beside))
        return (found + [self.capacity + 1] * 3)[:3]

    def dominating(self, length: int) -> list[int] | None:
        """Pieces that share a sequence with one of ``length`` in some best packing, if that is provable."""
        room = self.capacity - length
        partner = self.largest(room, (length,))
        if not partner:
            return [length]
        a, b, c = self.smallest(length)
        if partner == room or a + b > room:
            return [length, partner]
        if a + b + c <= room:
            return None
        # Two partners fit, three don't: compare with all pairs at once.
        pairs = [(x, self.largest(min(int(x), room - int(x)), (length, int(x)))) for x in np.flatnonzero(self.left[: room + 1])]
        pairs = [(int(x), y) for x, y in pairs if y and self.left[x] > (x == length)]
        if partner >= max(x + y for x, y in pairs):
            return [length, partner]
        second = self.largest(room - partner, (length, partner))
        if second and second >= max(y for _, y in pairs):
            return [length, partner, second]
        return None

    def reduce(self) -> None:
        found = True
        while found:
            found = False
            for length in np.flatnonzero(self.left)[::-1]:
                while self.left[length] and (pieces := self.dominating(int(length))):
                    self.fix(pieces)
                    found = True

    def best_fit(self) -> None:
        """Sequences with the same room are handled together: room -> [(first sequence, how many)]."""
        open_: dict[int, list[tuple[int, int]]] = {}
        rooms: list[int] = []

        def keep(room: int, sequence: int, n: int) -> None:
            if room and n:
                if room not in open_:
                    open_[room] = []
                    bisect.insort(rooms, room)
                open_[room].append((sequence, n))

        for length in map(int, np.flatnonzero(self.left)[::-1]):
            while n := int(self.left[length]):
                at = bisect.bisect_left(rooms, length)
                if at == len(rooms):
                    new = math.ceil(n / (self.capacity // length))
                    keep(self.capacity, self.sequences, new)
                    self.sequences += new
                room = rooms[at]
                sequence, many = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
                each = min(n, room // length)
                full = min(many, n // each)
                self.place(length, full * each, sequence, self.capacity - room, each)
                keep(room - each * length, sequence, full)
                keep(room, sequence + full, many - full)


def packing_plan(counts: dict[int, int], capacity: int) -> list[Placed]:
    """Where to put ``counts[length]`` pieces of each length in sequences of ``capacity``."""
    plan = Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.rows


class WordTokenizer:
    """The ids of whole texts, found word by word.

    The vocabulary is one of lower-case words that drops blanks, and no token crosses a blank or the end of
    a run of letters.  So the ids of a word, and of its letters, are the same wherever it stands and are remembered.
    Plain letters go to the model without the search for accents to combine and places to split, which takes longer
    than the model itself; all other words take the full way.

    When half of the memory is full of new words, those not met since the last time this happened are forgotten.
    """

    def __init__(self, definition: str, special_names: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(definition)
        self.full.encode_special_tokens = not special_names
        # The model reads the bytes of a letter as characters of their own.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {ord(letter): as_bytes.pre_tokenize_str(letter)[0][0] for letter in PLAIN_LETTERS}
        self.model = self.full.model
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.free = KNOWN_BYTES // 2

    def remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= KNOWN_CHARS:
            self.free -= WORD_BYTES + len(word) + len(ids)
            if self.free < 0:
                self.known, self.older, self.free = {}, self.known, KNOWN_BYTES // 2
            self.known[word] = ids
        return ids

    def any_text(self, word: str) -> bytes:
        return np.array(self.full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def plain(self, letters: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(letters.translate(self.spelling))]).tobytes()

    def recalled(self, find: Callable[[str], bytes], word: str) -> bytes:
        return self.known.get(word) or self.remember(word, self.older.get(word) or find(word))

    def word(self, word: str) -> bytes:
        if ids := self.older.get(word):
            return self.remember(word, ids)
        if not (plain := PLAIN_WORD.fullmatch(word)):
            return self.remember(word, self.any_text(word))
        letters, marks = plain.groups()
        ids = self.recalled(self.plain, letters.lower())
        if marks or letters != letters.lower():
            ids = self.remember(word, ids + (self.recalled(self.any_text, marks) if marks else b""))
        return ids

    def ids(self, text: str) -> np.ndarray:
        """The ids of the whole text and its end mark."""
        found = [self.known.get(word) or self.word(word) for word in text.replace("\n", " ").split(" ") if word]
        return np.append(np.frombuffer(b"".join(found), "<u4"), np.array([END_MARK], "<u4"))


@lru_cache(maxsize=1)
def _tokenizer(definition: str, special_names: bool) -> WordTokenizer:
    return WordTokenizer(definition, special_names)


def tokenized_pieces(
    docs: DataFrame, definition: str, starts_of: Callable[[int], Sequence[int]], special_names: bool = False
) -> DataFrame:
    """``docs`` (id, text) cut into pieces: id, piece, start, length, ids, tokens (of the whole document).

    ``starts_of`` says where the pieces of a document of so many tokens begin.  With ``special_names`` the name of a
    special token inside a text becomes that token, otherwise it is text like any other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition, special_names)
        for block in in_small_blocks(batches, "text"):
            rows, pieces = [], []
            for row, text in enumerate(block.column("text").to_pylist()):
                ids = tokenizer.ids(text or "")
                starts = starts_of(len(ids))
                rows += [row] * len(starts)
                ends = [*starts[1:], len(ids)]
                pieces += [(i, start, ids[start:end], len(ids)) for i, (start, end) in enumerate(zip(starts, ends))]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id").take(pa.array(rows, pa.int64())),
                    pa.array([p[0] for p in pieces], pa.int32()),
                    pa.array([p[1] for p in pieces], pa.int64()),
                    pa.array([len(p[2]) for p in pieces], pa.int64()),
                    pa.array([p[2].tobytes() for p in pieces], pa.binary()),
                    pa.array([p[3] for p in pieces], pa.int64()),
                ],
                ["id", "piece", "start", "length", "ids", "tokens"],
            )
        tokenizer.forget()  # an idle worker process holds no words

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary, tokens long")


def numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with nth, which counts the pieces of each length from 0 on without gaps."""
    blocks = 1 + pieces.count() // BLOCK_PIECES
    placed = pieces.withColumn("block", F.pmod(F.xxhash64("id", "piece"), F.lit(blocks)))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum("count").over(earlier), F.lit(0))
    blocks_begin = placed.groupBy("length", "block").count().select("length", "block", begin.alias("begin"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("id", "piece")) - 1
    return placed.withColumn("within", within).join(blocks_begin, ["length", "block"]).withColumn("nth", F.col("begin") + F.col("within"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (id, piece, length and more) with sequence_id and offset."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    names = "length long, first long, n long, sequence long, start_offset long, each long"
    plan = spark.createDataFrame(packing_plan(counts, capacity), names)
    columns = [F.col(c) for c in pieces.columns]
    number = F.col("nth") - F.col("first")
    return (
        numbered(pieces)
        .join(plan.withColumnRenamed("length", "of"), F.expr("length = of and nth >= first and nth < first + n"))
        .select(
            *columns,
            (F.col("sequence") + F.floor(number / F.col("each"))).alias("sequence_id"),
            (F.col("start_offset") + number % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    keep_ids: bool = True,
    special_names: bool = False,
) -> DataFrame:
    """One row per piece: ``id``, piece, start, length, ids_crc32, sequence_id, offset, and the token ids if wanted.

    ``tokenizer_file`` is read here and sent to the tasks; it needs to exist on this machine only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    pieces = tokenized_pieces(texts, definition, lambda tokens: range(0, tokens, capacity), special_names)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("tokens")
    packed = pack_pieces(settled(pieces if keep_ids else pieces.drop("ids")), capacity)
    return packed.select(
        F.col("id").alias(id), "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["ids"] if keep_ids else [])
    )


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), file, keep_ids=False, special_names=True)
