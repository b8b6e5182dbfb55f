"""The filter audit on small made-up rows, compared with filters applied one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from emporium.llm import filter_audit

COUNTS = ("words", "distinct_words", "capitals", "code_points", "symbols")


def plain_profile(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aabAB  \n\té€😀#|", k=rng.choice([1, 5, 80, 900]))) for _ in range(120)]
    long_words = ["y" * 70, "y" * 70, "y" * 69 + "z", "y" * 64, "y" * 65]
    return [*texts, None, "", " ", "a", "b", " ".join(long_words), " ".join(rng.choices("abcdef", k=50_000))]


def test_one_pass_counts_match_plain_counting():
    texts = made_up_texts(1)
    found = filter_audit.text_profile(pa.array(texts))
    assert list(zip(*[found[c].tolist() for c in COUNTS])) == [plain_profile(text) for text in texts]


def test_words_with_equal_hashes_are_told_apart():
    data = np.frombuffer(b"ab cd ab ce abc cd", np.uint8)
    starts, ends = np.array([0, 3, 6, 9, 12, 16]), np.array([2, 5, 8, 11, 15, 18])
    table = filter_audit.WordTable(data, starts, ends, np.zeros(6, np.int64))
    found = table.distinct(hashes=np.zeros(6, np.uint64))
    assert sorted(table.bytes(word) for word in found) == [b"ab", b"abc", b"cd", b"ce"]


def audited_plainly(docs, labels):
    """The audit by running all orders; ``docs`` are (id, text, lang), ``labels`` (id, quality, toxic)."""
    marks, smallest = {}, {}
    for id, quality, toxic in labels:
        good, bad = marks.get(id, (False, False))
        marks[id] = good or quality == 1, bad or toxic == 1
    for id, text, _ in docs:
        if id is not None:
            smallest[text or ""] = min(smallest.get(text or "", id), id)
    rows = []
    for id, text, lang in docs:
        words, distinct, capitals, points, symbols = plain_profile(text)
        fails = [words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * points, symbols > 0]
        fails.append(id is not None and smallest[text or ""] < id)
        rows.append((lang or "", {f for f, failed in zip("ABCDE", fails) if failed}, *marks.get(id, (False, False))))
    audit, removed_in_all = {}, Counter()
    for part in {row[0] for row in rows}:
        for order in permutations("ABCDE"):
            left, gone = [row for row in rows if row[0] == part], []
            unique = Counter("".join(sorted(row[1])) for row in left)
            for step, own in enumerate(order, 1):
                removed = [row for row in left if own in row[1]]
                redundant = sum(own in row[1] for row in gone)
                left, gone = [row for row in left if own not in row[1]], gone + removed
                removed_in_all[part, own] += len(removed)
                lost = sum(row[2] for row in removed), sum(row[3] for row in removed)
                audit[part, "".join(order), step] = [len(left), len(removed), redundant, unique[own], *lost]
    return {key: [*counts, removed_in_all[key[0], key[1][key[2] - 1]]] for key, counts in audit.items()}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    pool = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=rng.choice([50, 300]))) for _ in range(8)]
    pool += [pool[0] + " #", pool[1].upper(), " ".join(["same"] * 300), "", None]
    docs = [(i, rng.choice(pool), rng.choice(["en", "de", None, ""])) for i in range(90)]
    docs += [docs[3], docs[3], (None, pool[0], "en"), (None, pool[0], "en"), (5, pool[2], "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(4, 1, 0), (None, 1, 1)]
    return docs, labels


def test_audit_matches_filters_run_in_every_order(spark, tables):
    docs, labels = tables
    clashing = spark.createDataFrame([(*doc, "x", 1) for doc in docs], "doc_id long, text string, lang string, fails string, n int")
    found = filter_audit.audit_filters(clashing, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    got = {(row.part, row.filter_order, row.step): [row[c] for c in columns] for row in found.collect()}
    assert got == audited_plainly(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
