"""How document filters overlap: what each removes alone, after others, and on average over all orders.

Whether a filter is worth its place depends on what ran before it.  The audit finds for every document which of
five filters it fails, and derives from the counts of these patterns what every order of the filters would do.

All counts of a text come from one pass of a finite-state transducer over its UTF-8 bytes.  A table maps the state
(between words or inside one) and the class of a byte to the next state and to marks: word begins, word ends,
capital, symbol, continuation of a code point.  The next state depends on the byte alone, so the table is applied to
all bytes at once.  The word spans go into a hash table of open slots, where equal hashes count as the same word
only after their bytes were compared.

The filters: A fewer than 200 words; B distinct words are less than half of all; C more than 3 percent of the code
points are capitals A-Z; D any of ``#$%&*|``; E the same text under a smaller id.

Defined cases: a NULL text is an empty one; a NULL part counts under the empty string; a row without an id has no
smaller one, and is none; repeated rows count each, and don't make each other fail E; a document without a label, or
with a NULL one, is neither good nor toxic; several labels of one id count as one that is good or toxic if any is; an
empty table gives an empty result.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import read_table
from emporium.llm.words import in_small_blocks, mixed, text_bytes

FILTERS = "ABCDE"

# Classes of bytes.
BLANK, LETTER, CAPITAL, SYMBOL, CONTINUATION = range(5)
BYTE_CLASS = np.full(256, LETTER, np.uint8)
BYTE_CLASS[[0x20, *range(0x09, 0x0E)]] = BLANK
BYTE_CLASS[ord("A") : ord("Z") + 1] = CAPITAL
BYTE_CLASS[list(b"#$%&*|")] = SYMBOL
BYTE_CLASS[0x80:0xC0] = CONTINUATION

# States, and what the transducer marks; NEXT_STATE is the same from every state.
BETWEEN, INSIDE = range(2)
BEGINS, ENDS, IS_CAPITAL, IS_SYMBOL, CONTINUES = (1 << i for i in range(5))
NEXT_STATE = np.array([BETWEEN, INSIDE, INSIDE, INSIDE, INSIDE], np.uint8)
MARKS = np.array(
    [
        [0, BEGINS, BEGINS | IS_CAPITAL, BEGINS | IS_SYMBOL, BEGINS | CONTINUES],
        [ENDS, 0, IS_CAPITAL, IS_SYMBOL, CONTINUES],
    ],
    np.uint8,
)

#: Words of more bytes are compared as byte strings, one by one.
LONG_WORD = 64


def _looked_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """``table[codes]`` for bytes, without widening them to indexes."""
    return np.frombuffer(codes.tobytes().translate(table.tobytes().ljust(256, b"\0")), np.uint8)


def transduced(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The marks of every byte of texts that begin at ``at``, and of one blank after the last."""
    classes = np.append(_looked_up(BYTE_CLASS, data), np.uint8(BLANK))
    state = np.append(np.uint8(BETWEEN), _looked_up(NEXT_STATE, classes[:-1]))
    marks = _looked_up(MARKS.ravel(), state * np.uint8(MARKS.shape[1]) + classes).copy()
    # A text ends its last word and starts between words, also where no blank divides it from its neighbour.
    heads = np.unique(at[(at > 0) & (at < len(data))])
    marks[heads] = MARKS[BETWEEN, classes[heads]] | np.where(state[heads] == INSIDE, ENDS, 0).astype(np.uint8)
    return marks


def _chunk(eights: np.ndarray, starts: np.ndarray, lengths: np.ndarray, i: int) -> np.ndarray:
    """Bytes 8i to 8i + 8 of each word as a number; bytes beyond the word are 0."""
    beyond = np.clip(8 * (i + 1) - lengths, 0, 8).astype(np.uint64)
    found = eights[starts + 8 * i]
    # Shifting by all 64 bits is undefined, so the last byte's shift is made apart.
    half = np.uint64(4) * beyond
    return (found << half) << half


class WordTable:
    """Distinct words of each text: a hash table with open slots and compared bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray):
        padded = np.append(data, np.zeros(LONG_WORD + 8, np.uint8))
        self.eights = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
        self.data, self.starts, self.lengths, self.owners = data, starts, ends - starts, owners

    def bytes(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.starts[word] + self.lengths[word]].tobytes()

    def hashes(self) -> np.ndarray:
        found = mixed(self.owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + self.lengths.astype(np.uint64))
        open_ = np.arange(len(found))
        for i in range(LONG_WORD // 8):
            open_ = open_[self.lengths[open_] > 8 * i]
            found[open_] = mixed(found[open_] ^ _chunk(self.eights, self.starts[open_], self.lengths[open_], i))
        for word in np.flatnonzero(self.lengths > LONG_WORD):
            digest = hashlib.blake2b(self.bytes(word), digest_size=8).digest()
            found[word] ^= np.frombuffer(digest, "<u8")[0]
        return found

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` stand in the same text and have the same bytes."""
        same = (self.owners[a] == self.owners[b]) & (self.lengths[a] == self.lengths[b])
        open_ = np.flatnonzero(same & (a != b))
        for i in range(LONG_WORD // 8):
            open_ = open_[same[open_] & (self.lengths[a[open_]] > 8 * i)]
            x, y, lengths = self.starts[a[open_]], self.starts[b[open_]], self.lengths[a[open_]]
            same[open_] = _chunk(self.eights, x, lengths, i) == _chunk(self.eights, y, lengths, i)
        for pair in open_[same[open_] & (self.lengths[a[open_]] > LONG_WORD)]:
            same[pair] = self.bytes(a[pair]) == self.bytes(b[pair])
        return same

    def distinct(self, hashes: np.ndarray | None = None) -> np.ndarray:
        """One word, by number, for every different word of every text."""
        size = 1 << max(4, (2 * len(self.starts)).bit_length())
        table = np.full(size, -1, np.int64)
        waiting = np.arange(len(self.starts))
        slots = ((self.hashes() if hashes is None else hashes) % np.uint64(size)).astype(np.int64)
        while len(waiting):
            free = table[slots] < 0
            table[slots[free]] = waiting[free]
            held = self.equal(table[slots], waiting)
            waiting, slots = waiting[~held], (slots[~held] + 1) % size
        return table[table >= 0]


def text_profile(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, distinct_words, capitals, code_points and symbols."""
    data, at = text_bytes(texts)
    marks = transduced(data, at)

    def per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, at))

    starts, ends = np.flatnonzero(marks & BEGINS), np.flatnonzero(marks & ENDS)
    owners = np.searchsorted(at, starts, "right") - 1
    words = WordTable(data, starts, ends, owners).distinct()
    return {
        "words": per_text(starts),
        "distinct_words": np.bincount(owners[words], minlength=len(texts)),
        "capitals": per_text(np.flatnonzero(marks & IS_CAPITAL)),
        "code_points": np.diff(at) - per_text(np.flatnonzero(marks & CONTINUES)),
        "symbols": per_text(np.flatnonzero(marks & IS_SYMBOL)),
    }


def profiled(docs: DataFrame) -> DataFrame:
    """``docs`` (id, part, text) to id, part, a digest of the text, and its counts."""
    counts = ("words", "distinct_words", "capitals", "code_points", "symbols")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_small_blocks(batches, "text"):
            texts = block.column("text")
            found = text_profile(texts)
            digests = [hashlib.blake2b((t or "").encode(), digest_size=16).digest() for t in texts.to_pylist()]
            columns = [block.column("id"), block.column("part"), pa.array(digests, pa.binary())]
            columns += [pa.array(found[c], pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "digest", *counts])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"id {kind}, part string, digest binary, " + ", ".join(f"{c} long" for c in counts))


def failure_patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail the same filters: part, fails (such as ``ACE``), good, toxic, n.

    ``docs`` has id, part and text; ``labels`` has id, good and toxic.  Equal texts are compared by digest after
    those of one part were counted, so a text that a third of all documents share stays small.
    """
    own = F.concat(
        F.when(F.col("words") < 200, "A").otherwise(""),
        F.when(100 * F.col("distinct_words") < 50 * F.col("words"), "B").otherwise(""),
        F.when(100 * F.col("capitals") > 3 * F.col("code_points"), "C").otherwise(""),
        F.when(F.col("symbols") > 0, "D").otherwise(""),
    )
    marked = labels.groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    marked = marked.select("id", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    rows = (
        profiled(docs)
        .select("id", "part", "digest", own.alias("fails"))
        .groupBy("id", "part", "digest", "fails")
        .agg(F.count("*").alias("n"))
        .join(marked, "id", "left")
        .fillna(False, ["good", "toxic"])
    )
    named = F.when(F.col("id").isNotNull(), F.struct("id", "n"))
    alike = rows.groupBy("digest", "part", "fails", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(named).alias("first"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("unnamed")
    )
    # Rows of one id can lie in several parts; all that have the text's smallest id pass.
    smallest = alike.groupBy("digest").agg(F.min("first.id").alias("smallest"))
    passing = F.coalesce("unnamed", F.lit(0)) + F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("fails").alias("fails"), passing.alias("n")),
        F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - passing).alias("n")),
    )
    return (
        alike.join(smallest, "digest")
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "fails", "good", "toxic")
        .agg(F.sum("n").alias("n"))
    )


def filter_interactions(patterns: DataFrame) -> DataFrame:
    """What each filter does at each step of each order; ``patterns`` as :func:`failure_patterns` returns them."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = F.sequence(F.lit(1), F.lit(len(FILTERS)))
    fails_own = F.col("fails").contains(F.col("letter"))
    reached = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') = fails")

    def documents(condition) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    audit = (
        patterns.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(steps))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
        .groupBy("part", "filter_order", "step", "letter")
        .agg(
            documents(reached & ~fails_own).alias("kept"),
            documents(reached & fails_own).alias("removed"),
            documents(~reached & fails_own).alias("redundant"),
            documents(F.col("fails") == F.col("letter")).alias("unique_fails"),
            documents(reached & fails_own & F.col("good")).alias("good_lost"),
            documents(reached & fails_own & F.col("toxic")).alias("toxic_lost"),
        )
    )
    total = audit.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return audit.join(total, ["part", "letter"]).drop("letter")


def audit_filters(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """The interactions of the five filters over ``docs``, one row per part, order and step.

    ``labels`` has ``id``, quality and toxic; 1 stands for yes.  Counts of documents: kept after the step, removed
    by it, redundant (they fail its filter but are gone), unique_fails (they fail no other), good_lost and
    toxic_lost (of those removed), and shapley, what its filter removes summed over all orders.
    """
    patterns = failure_patterns(
        docs.select(F.col(id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(text).alias("text")),
        labels.select(F.col(id).alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")),
    )
    return filter_interactions(patterns)


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """How five quality filters overlap, per language and for every order of them."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
