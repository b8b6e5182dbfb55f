"""The whole way from documents to packed sequences, on small tables that the test makes up."""

import random

import corpus_pipeline


def test_decisions_of_all_stages_take_effect(spark, scratch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghinorst", k=rng.randint(2, 9))) for _ in range(3000)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    frame, passage, copied = prose(12), prose(15), prose(80)
    texts = [f"{prose(60)}\n{frame}" for _ in range(8)]
    texts += [copied, copied, copied.rsplit(" ", 1)[0] + " end", f"{prose(40)} {passage} {prose(40)}", "too short", "", None, prose(9000)]
    rows = [(i, text, "en", f"site{i}", len(text or ""), "clash") for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row"], name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(left) and set(left) == {*range(9), 11, 15}
    assert all(left[i] == texts[i].split("\n")[0] for i in range(8)) and left[8] == copied and left[15] == texts[15]
    assert passage not in left[11] and len(left[11].split()) == 80

    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    assert set(pieces.doc_id) == set(left) and (pieces.groupby("sequence_id").length.sum() <= 4096).all()


def test_empty_tables_go_through(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
