"""Grade documents with an ordinal regression on their words.

Rated documents have grades 0, 1, 2 and so on.  One set of weights gives every document a score, and ordered
thresholds cut the scores into grades: P(grade <= k) = sigmoid(threshold_k - score).  Because all grades share the
weights, a few rated documents of a rare grade suffice.  A document's expected grade ranks it; the
probability of reaching a grade selects it.

Words are hashed into ``FEATURES`` columns, so the model has a fixed size.  It is fitted to at most
``sample_rows`` rated documents, chosen by a hash of their id, and applied to all.

Defined cases: a NULL text is graded as one without words; ratings that are NULL or have no document teach
nothing; without any rating all grades are NULL, and the job keeps every document; repeated rows are graded alike; an
empty table gives an empty result.  All columns pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import read_table
from emporium.llm.words import ALPHANUMERIC, find_words, in_small_blocks, text_bytes

FEATURES = 1 << 16
#: The last columns hold the share of distinct words, in eighths, and one column for each punctuation mark.
RARITY, MARKS = FEATURES - 512, FEATURES - 256

#: Brings the shares of words to the size of the other features.
SCALE = 10


class Features(NamedTuple):
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, found: Features, rows: int) -> np.ndarray:
        """Per document the probabilities of reaching grade 1, 2 and so on."""
        scores = np.bincount(found.row, found.value * self.weights[found.column], rows)
        return 1 / (1 + np.exp(self.thresholds - scores[:, None]))


def text_features(texts: pa.Array) -> Features:
    """Square roots of the shares of a text's words and punctuation marks."""
    words = find_words(texts, ALPHANUMERIC)
    data, at = text_bytes(texts)
    marks = np.flatnonzero((ALPHANUMERIC[data] == 0) & (data > 0x20))
    row = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(words.first)), np.searchsorted(at, marks, "right") - 1])
    column = np.concatenate([(words.hashes % np.uint64(RARITY)).astype(np.int64), MARKS + data[marks].astype(np.int64)])
    keys, counts = np.unique(row * FEATURES + column, return_counts=True)
    row, column = keys // FEATURES, keys % FEATURES
    total = np.maximum(np.bincount(row, counts, len(texts)), 1)
    distinct = np.bincount(row, minlength=len(texts)) / total
    return Features(
        np.concatenate([row, np.arange(len(texts))]),
        np.concatenate([column, RARITY + (8 * distinct).astype(np.int64)]),
        np.concatenate([SCALE * np.sqrt(counts / total[row]), np.ones(len(texts))]),
    )


def fit_ordinal(found: Features, grades: np.ndarray, turns: int = 300, rate: float = 0.03, sparsity: float = 3e-4) -> OrdinalModel:
    """Maximum likelihood by gradient steps whose size adapts to each weight (Adam).

    After each step all weights move towards zero by ``sparsity`` of its size, so only words that tell
    grades apart keep one; most words are too rare to.
    """
    top = int(grades.max())
    # Thresholds are a first value and the logarithms of the steps to the next.
    parameters = np.zeros(FEATURES + max(1, top))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    rows = np.arange(len(grades))

    def thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([parameters[FEATURES : FEATURES + 1], np.exp(parameters[FEATURES + 1 :])]))

    for turn in range(1, turns + 1):
        model = OrdinalModel(parameters[:FEATURES], thresholds())
        below = np.pad(1 - model.reaching(found, len(grades)), ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
        upper, lower = below[rows, grades + 1], below[rows, grades]
        likelihood = np.maximum(upper - lower, 1e-9)
        by_score = (1 - upper - lower) / len(grades)
        by_threshold = np.zeros(below.shape[1])
        np.add.at(by_threshold, grades + 1, -upper * (1 - upper) / likelihood / len(grades))
        np.add.at(by_threshold, grades, lower * (1 - lower) / likelihood / len(grades))
        later = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        later[1:] *= np.exp(parameters[FEATURES + 1 :])
        by_weight = np.bincount(found.column, found.value * by_score[found.row], FEATURES)
        slope = np.concatenate([by_weight, later])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        step = rate / (np.sqrt(square / (1 - 0.999**turn)) + 1e-6)
        parameters -= step * mean / (1 - 0.9**turn)
        weights = parameters[:FEATURES]
        parameters[:FEATURES] = np.sign(weights) * np.maximum(np.abs(weights) - sparsity * step[:FEATURES], 0)
    return OrdinalModel(parameters[:FEATURES].copy(), thresholds())


def fit_quality(rated: DataFrame, docs: DataFrame, id: str = "doc_id", text: str = "text", grade: str = "grade", sample_rows: int = 20_000) -> OrdinalModel:
    """Fit to at most ``sample_rows`` rows of ``rated`` (``id``, ``grade``) that have a document."""
    chosen = rated.select(F.col(id).alias("id"), F.col(grade).cast("int").alias("grade")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "grade").limit(sample_rows)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_small_blocks(batches, "text"):
            found = text_features(block.column("text"))
            order = np.argsort(found.row, kind="stable")
            offsets = pa.array(np.searchsorted(found.row[order], np.arange(block.num_rows + 1)), pa.int32())
            columns, values = pa.array(found.column[order], pa.int32()), pa.array(found.value[order], pa.float32())
            yield pa.RecordBatch.from_arrays(
                [block.column("grade"), pa.ListArray.from_arrays(offsets, columns), pa.ListArray.from_arrays(offsets, values)],
                ["grade", "columns", "values"],
            )

    sample = texts.mapInArrow(features, "grade int, columns array<int>, values array<float>").toArrow().combine_chunks()
    if not sample.num_rows:
        return OrdinalModel(np.zeros(FEATURES), np.array([np.nan]))
    columns, values = sample.column("columns").combine_chunks(), sample.column("values").combine_chunks()
    row = np.repeat(np.arange(sample.num_rows), np.diff(columns.offsets.to_numpy()))
    found = Features(row, columns.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy().astype(float))
    return fit_ordinal(found, sample.column("grade").to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """``docs`` as the column ``row``, with expected_grade and p_top, the probability of the highest grade."""

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_small_blocks(batches, "text"):
            reaching = model.reaching(text_features(block.column("text")), block.num_rows)
            expected, top = (pa.array(x, from_pandas=True) for x in (reaching.sum(axis=1), reaching[:, -1]))
            yield pa.RecordBatch.from_arrays([block.column("row"), expected, top], ["row", "expected_grade", "p_top"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(grade, rows.selectExpr("row", "cast(null as double) as expected_grade", "cast(null as double) as p_top").schema)


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents: 0 is poor text, 1 good but toxic, 2 good and clean; those that likely reach 2 are kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = fit_quality(read_table(spark, folder, "labels").select("doc_id", grade.alias("grade")), docs)
    kept = F.coalesce(F.col("p_top") >= 0.5, F.lit(True)).alias("kept")
    return grade_documents(docs, model).select("row.doc_id", "expected_grade", "p_top", kept)
