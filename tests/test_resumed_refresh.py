"""A silver refresh that starts again, on sellers made up for the test."""

import pytest

from emporium.plans import silver
from emporium.plans.refresh import DropsUntil, silver_refresh
from emporium.sources.lake import Lake
from emporium.sources.raw import RawTables

SCHEMA = (
    "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, "
    "run_date string, ingested_at timestamp, source_file string"
)


def test_a_refresh_skips_tables_that_took_in_the_same_rows(spark, scratch, monkeypatch):
    def land(*rows):
        spark.createDataFrame([(*r, None, "f") for r in rows], SCHEMA).write.mode("append").parquet(f"{scratch}/sellers.parquet")

    def refresh(bronze):
        return {r["seller_id"]: r["seller_city"] for r in silver_refresh(spark, lake, bronze, ["sellers"])["sellers"].collect()}

    lake, raw = Lake(spark, f"{scratch}/lake"), RawTables(spark, scratch)
    land(("s1", "01000", "Rio", "RJ", "2018-01-01"), ("s2", "01000", "Rio", "RJ", "2018-01-08"))
    assert refresh(DropsUntil(raw, "2018-01-01")) == {"s1": "Rio"}
    assert refresh(raw) == {"s1": "Rio", "s2": "Rio"}
    with monkeypatch.context() as patch:
        patch.setitem(silver.TRANSFORMS, "sellers", lambda bronze: pytest.fail("the table is current"))
        assert refresh(raw) == {"s1": "Rio", "s2": "Rio"}
    land(("s1", "01000", "Santos", "SP", "2018-01-15"))
    assert refresh(raw) == {"s1": "Santos", "s2": "Rio"}
