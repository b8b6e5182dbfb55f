"""Vector codes compared with a codebook fit that rescans every entry for every part."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from emporium.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def fitted_plainly(rows, entries):
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    points = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in kept]).reshape(len(kept), 4, -1)
    books = [points[:entries, i].copy() for i in range(4)]
    for turn in range(5):
        distances = [((points[:, i, None] - books[i]) ** 2).sum(2) for i in range(4)]
        if turn < 4:
            for i, nearest in enumerate(d.argmin(1) for d in distances):
                for entry in set(nearest.tolist()):
                    mine = points[nearest == entry, i]
                    books[i][entry] = [int(total) // len(mine) for total in mine.sum(0)]
    codes = np.stack([d.argmin(1) for d in distances], 1).tolist()
    errors = sum(d.min(1) for d in distances).tolist()
    return kept, codes, errors, np.array(books)


def made_up_vectors():
    rng = random.Random(8)
    # A coarse grid gives many equally near entries.
    rows = [(i, [rng.randint(-3, 3) / 1024 for _ in range(8)], rng.choice([1, 2, None]), "x") for i in range(400)]
    rows += [rows[5], rows[5], (None, [0.5] * 8, 1, "x"), (900, None, 1, "x"), (901, [], 1, "x")]
    bad = [None, math.nan, math.inf]
    return rows + [(910 + i, [0.1] * 7 + [x], 1, "x") for i, x in enumerate(bad)]


def test_codes_match_full_rescans(spark):
    rows = made_up_vectors()
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=20)
    kept, codes, errors, expected = fitted_plainly(rows, 20)
    assert (books == expected).all()
    got = sorted((r.vec_id is None, r.vec_id or 0, r.code, r.error) for r in coded.collect())
    assert got == sorted((r[0] is None, r[0] or 0, code, error) for r, code, error in zip(kept, codes, errors))

    of_label = defaultdict(int)
    for row, error in zip(kept, errors):
        of_label[row[2]] += error
    summed = vector_codes.with_label_errors(coded).collect()
    assert len(summed) == len(kept) and all(r.label_error == of_label[r.label] for r in summed)


def test_only_moved_entries_are_compared_and_ties_go_to_the_lowest():
    entries = np.array([[0], [10], [4], [2]])
    points = np.array([[1], [9], [3], [2]])
    # Entries 0 and 1 stayed; the third point had entry 2, which moved, as did entry 3.
    own, distance = vector_codes.reassigned(
        points, entries, np.array([False, False, True, True]), np.array([0, 1, 2, 0]), np.array([1, 1, 0, 4])
    )
    assert own.tolist() == [0, 1, 2, 3] and distance.tolist() == [1, 1, 1, 0]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i)] * 4, None, "x") for i in range(3)], SCHEMA)
    coded, books = vector_codes.encode_vectors(few)
    assert books.shape == (4, 3, 1) and sorted(r.code for r in coded.collect()) == [[i] * 4 for i in range(3)]
    coded, books = vector_codes.encode_vectors(few.limit(0))
    assert coded.count() == 0 and not books.size


def test_vectors_of_unequal_length_are_refused(spark):
    uneven = spark.createDataFrame([(1, [1.0] * 4, 1, "x"), (2, [1.0] * 8, 1, "x")], SCHEMA)
    with pytest.raises(Exception, match="all vectors need"):
        vector_codes.encode_vectors(uneven)
