"""Evenly filled windows: sums, round trip of the tokens, and odd rows."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from emporium.llm import packing, window_packing


@pytest.mark.parametrize("tokens", [1, 63, 64, 65, 127, 128, 129, 200, 255, 256, 257, 512, 900])
def test_pieces_cover_a_document_and_only_rests_are_odd(tokens):
    starts = window_packing.piece_starts(tokens, 256)
    lengths = np.diff([*starts, tokens]).tolist()
    assert starts[0] == 0 and sum(lengths) == tokens and min(lengths) > 0
    assert all(length in (256, 128, 64, 32) for length in lengths[:-1]) and (lengths[-1] == 256 or lengths[-1] <= 32 or tokens % 32 == 0)


def test_differencing_gives_nearly_equal_sums():
    rng = random.Random(2)
    lengths = [rng.randint(1, 256) for _ in range(2000)]
    windows = window_packing.differenced(lengths, 120)
    sums = [sum(lengths[i] for i in window) for window in windows]
    assert sorted(i for window in windows for i in window) == list(range(2000))
    assert len(windows) == 120 and max(sums) - min(sums) <= 4


def test_windows_rise_when_capacity_is_exceeded():
    assert sorted(map(len, window_packing.equal_windows([700] * 9, 1000))) == [1] * 9
    assert sorted(map(len, window_packing.equal_windows([500] * 9, 1000))) == [1] + [2] * 4
    assert window_packing.equal_windows([1000], 1000) == [[0]]


def test_windows_give_the_tokens_back(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 40, 200]))) for _ in range(80)]
    texts += [None, "", "a<|endoftext|>b", " ".join(rng.choices(words, k=9000))]
    # Repeated rows, and a column whose name clashes with one of the result.
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(7, texts[7], "x")] * 30
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    found = window_packing.pack_equal_windows(docs, file, capacity=256).collect()
    with open(file, encoding="utf-8") as definition:
        tokenizer = packing.WordTokenizer(definition.read(), special_names=False)

    windows, pieces = defaultdict(list), defaultdict(list)
    for row in found:
        assert len(row.ids) == 4 * row.length
        windows[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for window in windows.values():
        ends = np.cumsum([length for _, length in sorted(window)])
        assert ends[-1] <= 256 and [offset for offset, _ in sorted(window)] == [0, *ends[:-1]]
    assert len(windows) <= 1.03 * sum(row.length for row in found) / 256 + 1
    for id, text, _ in rows[: len(texts)]:
        ids = tokenizer.ids(text or "")
        of_one = sorted(pieces[id], key=lambda row: row.start)[:: 31 if id == 7 else 1]
        assert b"".join(bytes(row.ids) for row in of_one) == ids.tobytes()
        assert {row.doc_tokens for row in of_one} == {len(ids)}


def test_no_documents_give_no_windows(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert window_packing.pack_equal_windows(spark.createDataFrame([], "doc_id long, text string"), file).count() == 0


def test_names_of_special_tokens_are_text_unless_asked_for():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    text = "one<|endoftext|>two <|endoftext|>"
    for special in (False, True):
        tokenizer = packing.WordTokenizer(definition, special)
        whole = tokenizer.full.encode(text, add_special_tokens=False).ids
        assert tokenizer.ids(text).tolist() == [*whole, packing.END_MARK]
        assert (whole.count(49407) == 2) == special
