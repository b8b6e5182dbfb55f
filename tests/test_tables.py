"""Stored tables: keyed upserts, partitions, versions, and jobs that are killed."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from emporium.operators.versions import newest_version
from emporium.sources.files import subfolders
from emporium.sources.tables import LANDED, StoredTable


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


def _rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def _files(root):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names)


def test_replace_insert_keep(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    assert table.upsert(_kv(spark, [("1", "a"), ("2", "b")]), ["k"]) == 2
    assert table.upsert(_kv(spark, [("2", None), ("3", "c"), ("1", "a")]), ["k"]) == 2
    assert _rows(table) == [("1", "a"), ("2", None), ("3", "c")]


def test_empty_source_and_rerun_write_nothing(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    source = _kv(spark, [("1", "a")])
    table.upsert(source, ["k"], notes={"drop": "1"})
    before = _files(scratch)
    assert table.upsert(_kv(spark, []), ["k"], notes={"drop": "1"}) == 0
    assert table.upsert(source, ["k"], notes={"drop": "1"}) == 0
    assert table.replace(source, notes={"drop": "1"}) == 0
    assert _files(scratch) == before
    assert table.upsert(source, ["k"], notes={"drop": "2"}) == 0 and table.version().notes == {"drop": "2"}


def test_null_key_matches_null_key_and_nulls_are_changes(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    schema = "k string, a string, b string"
    table.upsert(spark.createDataFrame([(None, "x", None)], schema), ["k"])
    assert table.upsert(spark.createDataFrame([(None, None, "x")], schema), ["k"]) == 1
    assert _rows(table) == [(None, None, "x")]


def test_an_upsert_rewrites_only_partitions_with_changes(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    schema = "k string, v string, d string"
    rows = [("1", "a", "2018-01"), ("2", "b", "2018-01"), ("3", "c", "2018-02"), ("4", "d", "2018-03"), (None, "n", None)]
    table.upsert(spark.createDataFrame(rows, schema), ["k"], "d")
    before = table.version().folders
    # Key 1 moves from January to February, key 5 is new, key 4 is as before.
    source = spark.createDataFrame([("1", "a", "2018-02"), ("5", "e", "2018-02"), ("4", "d", "2018-03")], schema)
    assert table.upsert(source, ["k"], "d") == 2
    assert _rows(table) == sorted(
        [("1", "a", "2018-02"), ("2", "b", "2018-01"), ("3", "c", "2018-02"), ("4", "d", "2018-03"), ("5", "e", "2018-02"),
         (None, "n", None)], key=str)
    after = table.version().folders
    assert {name for name in before if before[name] != after[name]} == {"d=2018-01", "d=2018-02"}
    # Key 2 leaves January, which empties and goes; the NULL partition is found again.
    table.upsert(spark.createDataFrame([("2", "b", "2018-03"), (None, "m", None)], schema), ["k"], "d")
    assert "d=2018-01" not in table.version().folders
    assert {(k, d) for k, _, d in _rows(table)} >= {("2", "2018-03"), (None, None)} and len(_rows(table)) == 6


def test_changes_since_a_version(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    schema = f"k string, v string, {LANDED} string"
    table.upsert(spark.createDataFrame([("1", "a", "2018-01"), ("2", "b", "2018-01"), ("3", "c", "2018-02")], schema), ["k"], LANDED)
    # Key 1 landed again as it was, which is no change.
    table.upsert(spark.createDataFrame([("1", "a", "2018-03"), ("2", "B", "2018-03"), ("4", "d", "2018-03")], schema), ["k"], LANDED)
    assert sorted(map(tuple, table.changes_since(1).collect())) == [("2", "B"), ("4", "d")]
    assert table.changes_since(2).count() == 0
    unused = table.unused_folders()
    assert [os.path.basename(folder) for folder in unused] == [f"{LANDED}=2018-01"]


def test_an_empty_table_can_be_read(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    assert table.version() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(_kv(spark, []), ["k"], "v")
    assert table.read().columns == ["k", "v"] and table.read().count() == 0


KILLED_JOB = """
import os, sys
from pyspark.sql import SparkSession
from emporium.sources.tables import StoredTable

class Killed(StoredTable):
    def publish(self, version):
        if sys.argv[2] == "after":
            super().publish(version)
        os.kill(os.getpid(), 9)

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = [(str(i), "new", f"2018-0{i % 3 + 1}") for i in range(9)]
Killed(spark, sys.argv[1]).upsert(spark.createDataFrame(rows, "k string, v string, d string"), ["k"], "d")
"""


def test_a_killed_job_leaves_the_table_whole(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    old = [(str(i), "old", f"2018-0{i % 3 + 1}") for i in range(6)]
    new = [(str(i), "new", f"2018-0{i % 3 + 1}") for i in range(9)]
    table.upsert(spark.createDataFrame(old, "k string, v string, d string"), ["k"], "d")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    for moment, expected in (("before", old), ("after", new)):
        job = subprocess.run([sys.executable, "-c", KILLED_JOB, table.path, moment], env=os.environ | {"PYTHONPATH": path}, timeout=300)
        assert job.returncode == -9
        assert _rows(table) == sorted(expected)
    table.upsert(spark.createDataFrame(new, "k string, v string, d string"), ["k"], "d")
    assert _rows(table) == sorted(new)


def test_newest_version_rule(spark):
    df = spark.createDataFrame(
        [
            ("k1", "old", "2018-01-01", 1), ("k1", "new", "2018-01-08", 1),
            ("k2", "b", "2018-01-01", 2), ("k2", "a", "2018-01-01", 2), ("k2", None, "2018-01-01", 1),
            ("k3", None, "2018-01-01", 5), ("k3", "z", "2018-01-01", 5),
            (None, "n1", "2018-01-01", 1), (None, "n2", "2018-01-02", 1),
        ],
        "k string, v string, run_date string, t int",
    ).withColumn("ingested_at", F.timestamp_seconds("t")).drop("t")
    got = {r["k"]: r["v"] for r in newest_version(df, ["k"]).collect()}
    assert got == {"k1": "new", "k2": "a", "k3": None, None: "n2"}


def test_whole_partitions_are_dropped_unread_and_upserts_keep_to_their_keys(spark, scratch):
    table = StoredTable(spark, f"{scratch}/drops")
    rows = spark.createDataFrame([(1, "one", "a"), (2, "two", "b"), (3, "three", "b"), (4, "four", "c")], "id int, word string, run string")
    table.append(rows, "run")
    batches = subfolders(spark, table.path)
    assert table.remove(spark.createDataFrame([("b",)], "run string")) == 2
    assert subfolders(spark, table.path) == batches
    assert {r.id for r in table.read().collect()} == {1, 4}

    kept = StoredTable(spark, f"{scratch}/keys")
    kept.upsert(rows, ["id"])
    named = spark.createDataFrame([(1,), (2,)], "id int")
    assert kept.upsert(spark.createDataFrame([(1, "uno", "a")], rows.schema), ["id"], complete=True, within=named) == 2
    assert {(r.id, r.word) for r in kept.read().collect()} == {(1, "uno"), (3, "three"), (4, "four")}
