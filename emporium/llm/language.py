"""The language of whole texts, and of each stretch of a text that mixes languages.

The model counts letter triples per language, a word's ends included.  A word's script narrows the candidates
to languages written in it; the others are scored by the word's triples.  Viterbi's algorithm then labels all
words of a text at once: every change of language costs ``SWITCH`` nats, so single odd words don't break a
stretch, while a quoted passage does.  A text's language is the one with most letters.

Defined cases: a text that is NULL or has no letter is ``und`` with a score of 0, and so is every text when
nothing was learned; rows without a language or text teach nothing; repeated rows are labelled alike; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import read_table
from emporium.llm.words import in_small_blocks

UNKNOWN = "und"
TRIPLES = 1 << 16
SWITCH = 8.0
#: What a word costs in a language that isn't written in its script.
FOREIGN_SCRIPT = -30.0
#: A language uses a script if it has this share of the language's words.
SCRIPT_SHARE = 0.01

#: Where Unicode's blocks of letters change script.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "gurmukhi", 0x0A80: "gujarati", 0x0B00: "oriya", 0x0B80: "tamil",
    0x0C00: "telugu", 0x0C80: "kannada", 0x0D00: "malayalam", 0x0D80: "sinhala", 0x0E00: "thai", 0x0E80: "lao",
    0x0F00: "tibetan", 0x1000: "myanmar", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x1380: "other",
    0x1780: "khmer", 0x1800: "mongolian", 0x18B0: "other", 0x1D00: "latin", 0x1F00: "greek", 0x2000: "other",
    0x3040: "kana", 0x3100: "other", 0x3130: "hangul", 0x3190: "other", 0x3400: "han", 0xA000: "other",
    0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB1D: "hebrew", 0xFB50: "arabic", 0xFF00: "latin",
    0x10000: "other", 0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))


class Letters(NamedTuple):
    """Words (runs of letters) of consecutive texts."""

    triples: np.ndarray
    word: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """Every character in lower case; 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def find_letters(texts: list[str | None]) -> Letters:
    """The letters of ``texts``; starts and ends count characters of each word's own text."""
    texts = [text or "" for text in texts]
    at = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)])
    codes = np.frombuffer("".join(["\n", *(text + "\n" for text in texts)]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = _letter_table()[codes]
    here = np.flatnonzero(lower)
    triples = lower[here - 1] * np.uint32(0x9E3779B1) + lower[here] * np.uint32(0x85EBCA6B) + lower[here + 1] * np.uint32(0xC2B2AE35)
    triples = (triples ^ (triples >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    begins = lower[here - 1] == 0
    starts, ends = here[begins] - 1, here[lower[here + 1] == 0]
    blocks = np.array(list(SCRIPT_STARTS))
    scripts = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])[np.searchsorted(blocks, codes[starts + 1], "right") - 1]
    first = np.searchsorted(starts, at)
    shift = np.repeat(at[:-1], np.diff(first))
    return Letters(triples, np.flatnonzero(begins), scripts, starts - shift, ends - shift, first)


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Letter statistics of each language over all rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for block in in_small_blocks(batches, "text"):
            found = find_letters(block.column("text").to_pylist())
            ends = np.append(found.word, len(found.triples))[found.first]
            for row, lang in enumerate(block.column("lang").to_pylist()):
                own = counts.setdefault(lang, np.zeros(TRIPLES + len(SCRIPTS), np.int64))
                np.add.at(own, found.triples[ends[row] : ends[row + 1]], 1)
                np.add.at(own, TRIPLES + found.scripts[found.first[row] : found.first[row + 1]], 1)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "feature": pa.array(seen, pa.int64()), "n": own[seen]})

    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    found = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found.column("lang").to_pylist()))
    of = np.array([languages.index(lang) for lang in found.column("lang").to_pylist()], np.int64)
    counts = np.zeros((TRIPLES + len(SCRIPTS), len(languages)))
    counts[found.column("feature").to_numpy(), of] = found.column("n").to_numpy()
    smoothed = counts[:TRIPLES] + 0.5
    scripts = counts[TRIPLES:] >= SCRIPT_SHARE * counts[TRIPLES:].sum(axis=0)
    return Model(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), scripts & (counts[TRIPLES:] > 0))


def word_scores(found: Letters, model: Model) -> np.ndarray:
    """Per word and language the log-likelihood, compared with the likeliest language."""
    if not len(found.word):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.add.reduceat(model.triples[found.triples], found.word, axis=0)
    fits = model.scripts[found.scripts]
    fits |= ~fits.any(axis=1, keepdims=True)
    scores = np.where(fits, scores, -np.inf)
    return np.maximum(scores - scores.max(axis=1, keepdims=True), FOREIGN_SCRIPT)


def labelled_words(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word on the best path through its text; all texts advance together."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    running = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    came = np.zeros(len(scores), np.int16)
    switched = np.zeros(scores.shape, bool)
    for step, n in enumerate(running):
        at, now = begin[:n] + step, best[:n]
        if step:
            came[at] = now.argmax(axis=1)
            other = now.max(axis=1, keepdims=True) - switch
            switched[at] = now < other
            np.maximum(now, other, out=now)
        now += scores[at]
    labels, current = np.zeros(len(scores), np.int64), best.argmax(axis=1)
    for step, n in reversed(list(enumerate(running))):
        at = begin[:n] + step
        labels[at] = current[:n]
        if step:
            current[:n] = np.where(switched[at, current[:n]], came[at], current[:n])
    return labels


def identify_languages(docs: DataFrame, model: Model, text: str = "text", switch: float = SWITCH) -> DataFrame:
    """``docs`` as the column ``row``, with lang_pred, score (that language's share of the letters) and spans.

    Spans are stretches of one language: start, end (in characters) and lang.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    k = len(model.languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [find_letters(block.column("text").to_pylist()) for block in in_small_blocks([batch], "text")] if k else []
            scores = np.concatenate([np.zeros((0, max(1, k)), np.float32), *(word_scores(p, model) for p in parts)])
            counts = np.concatenate([np.diff(p.first) for p in parts]) if parts else np.zeros(batch.num_rows, np.int64)
            first = np.concatenate([[0], np.cumsum(counts)])
            labels = labelled_words(scores, first, switch)
            starts, ends = (np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]) for i in (3, 4))
            of = np.repeat(np.arange(batch.num_rows), counts)
            letters = np.bincount(of * max(1, k) + labels, ends - starts, batch.num_rows * max(1, k)).reshape(-1, max(1, k))
            total = letters.sum(axis=1)
            score = letters.max(axis=1) / np.maximum(total, 1)
            new = np.ones(len(labels), bool)
            new[1:] = (labels[1:] != labels[:-1]) | (of[1:] != of[:-1])
            last = np.append(new[1:], True)[: len(new)]
            spans = pa.StructArray.from_arrays(
                [pa.array(starts[new], pa.int64()), pa.array(ends[last], pa.int64()), names.take(pa.array(labels[new]))], ["start", "end", "lang"]
            )
            offsets = np.searchsorted(of[new], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    names.take(pa.array(np.where(total > 0, letters.argmax(axis=1), k))),
                    pa.array(score, pa.float64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                ],
                ["row", "lang_pred", "score", "spans"],
            )

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    schema = rows.select(
        "row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.expr("cast(null as array<struct<start:long,end:long,lang:string>>) as spans")
    ).schema
    return rows.mapInArrow(identify, schema)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from the text of two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select(F.col("row.doc_id").alias("doc_id"), "lang_pred", "score", "spans").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )
