"""Quality rules for documents, run as a cascade that stops at the first rule that rejects.

A rule is a condition on counts made from a document's text.  How much a rule costs and how many documents it
rejects differ widely, and a document that one rule has rejected needs no other.  So :func:`ordered_by_yield` times
each rule, with the counts that it needs, on a small sample and puts those first that reject most per second.
:func:`keep_good_documents` makes a count only when the cascade comes to its rule.  The order changes the work, never
the verdict.

Defined cases: a NULL text has no words and fails, as does an empty one; repeated rows are judged
alike; an empty table gives an empty result.  All columns pass through, whatever their names.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from types import SimpleNamespace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import read_table

#: A word is a run of anything but blanks and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8


class Rule(NamedTuple):
    """``rejects`` makes a condition from the text and the counts of :func:`counts`."""

    name: str
    rejects: Callable[[SimpleNamespace], Column]


BASE_RULES = (
    Rule("few_words", lambda c: c.n_words < 20),
    Rule("repeated_windows", lambda c: 100 * c.n_repeat_words > 30 * c.n_words),
)
#: Symbols by the word, capitals, lines and words that no prose has.
CASCADE_RULES = (
    Rule("symbols", lambda c: 10 * c.n_symbols > c.n_words),
    Rule("capitals", lambda c: 2 * F.length(F.regexp_replace(c.text, r"\P{Lu}+", "")) > c.word_chars),
    Rule("repeated_lines", lambda c: 2 * c.n_dup_lines > F.size(F.split(c.text, "\n"))),
    Rule("long_words", lambda c: c.word_chars > 25 * c.n_words),
)


def _given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), result)[0]


def words_in_repeated_windows(words: Column) -> Column:
    """How many words lie inside windows of ``WINDOW`` words that occur twice or more, the first included."""

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def covered(by_window: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            return (x["window"] == F.get(by_window, i - 1)["window"]) | (x["window"] == F.get(by_window, i + 1)["window"])

        return F.aggregate(
            F.sort_array(F.transform(F.filter(by_window, repeats), lambda x: x["at"])),
            F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda acc, at: F.struct(
                (acc["total"] + at + WINDOW - F.greatest(at, acc["end"])).alias("total"), (at + WINDOW).alias("end")
            ),
            lambda acc: acc["total"],
        )

    def counted(found: Column) -> Column:
        # Only texts in which a window repeats pay for finding where.
        placed = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _given(placed, covered)).otherwise(0)

    # A slice of a stored array copies all of it, one of an array just made doesn't.
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) > WINDOW, _given(_given(hashes, windows), counted)).otherwise(0)


def counts(text: Column, words: Column) -> dict[str, Column]:
    """Counts made from the whole of a text.

    n_words; word_chars, the characters in words; n_symbols, of ``#*$%&|<>``; n_dup_lines, the lines
    with a word that equal an earlier line; n_repeat_words, see :func:`words_in_repeated_windows`.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", "")),
        "n_dup_lines": _given(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": words_in_repeated_windows(words),
    }
    return {name: count.cast("long") for name, count in found.items()}


def in_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the column ``row``, with its text (NULL is empty) and words."""
    body = F.coalesce(F.col(text), F.lit("")).alias("text")
    return docs.select(F.struct("*").alias("row"), body).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))


def on_demand() -> SimpleNamespace:
    """Text and counts over the columns of :func:`in_words`, each made where a condition uses it."""
    return SimpleNamespace(text=F.col("text"), **counts(F.col("text"), F.col("words")))


def ordered_by_yield(found: DataFrame, rules: Sequence[Rule], sample_rows: int = 1000) -> list[Rule]:
    """``rules``, those first that reject most documents per second on a small sample of :func:`in_words`."""
    sample = found.select("text", "words").limit(sample_rows).cache()

    def timed(condition: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return rejected, time.perf_counter() - began

    try:
        timed(F.lit(True))
        idle = timed(F.length("text") < 0)[1]
        gain = {}
        for rule in rules:
            rejected, seconds = timed(rule.rejects(on_demand()))
            gain[rule] = rejected / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule])


def first_rejection(rules: Sequence[Rule], of: SimpleNamespace) -> Column:
    """The name of the first rule that rejects, NULL if none does; later rules aren't evaluated."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(rule.rejects(of), F.lit(rule.name))
    return verdict


def judged(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = CASCADE_RULES) -> DataFrame:
    """``docs`` as the column ``row``, with all :func:`counts`, base_failed (a base rule rejects) and kept (no rule does)."""
    found = in_words(docs, text)
    made = counts(F.col("text"), F.col("words"))
    counted = found.select("row", "text", *(count.alias(name) for name, count in made.items()))
    known = SimpleNamespace(text=F.col("text"), **{name: F.col(name) for name in made})
    order = ordered_by_yield(found, rules)
    return counted.withColumn("base_failed", first_rejection(BASE_RULES, known).isNotNull()).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(first_rejection(order, known).isNull())
    )


def keep_good_documents(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + CASCADE_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns.

    A filter on the verdict would be moved below the words, which finds them once per use; a generator isn't.
    """
    found = in_words(docs, text)
    verdict = first_rejection(ordered_by_yield(found, rules), on_demand())
    kept = F.filter(F.array("row"), lambda row: F.col("verdict").isNull())
    return found.select("row", verdict.alias("verdict")).select(F.inline(kept))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judged(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
