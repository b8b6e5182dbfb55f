"""Incremental ingest on a small landing written by the test.

The CSV rows are made up for the test; they include a quoted field with a
CR LF line break and doubled quotes, an empty field and a leading zero.
"""

import os

import pytest
from pyspark.sql import functions as F

from emporium.plans.ingest import ingest, load_files, loaded_files, plan_ingest
from emporium.sources import landing
from emporium.sources.bronze import BronzeStore
from emporium.sources.lake import Lake
from emporium.sources.landing import LandingError
from emporium.sources.manifest import read_manifest
from emporium.streaming import bronze as stream

ORDERS_HEADER = ",".join(
    '"' + c + '"'
    for c in ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
              "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
)


def _write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _landing(root):
    land = f"{root}/landing"
    _write(f"{land}/2018-01-01/orders_00.csv", ORDERS_HEADER + "\n"
           '"o1","c1","delivered","2018-01-01 10:00:00","","","",""\n'
           '"o2","c2","shipped","2018-01-01 11:00:00",,,,""\n', 1_514_800_000)
    _write(f"{land}/2018-01-01/customers_00.csv",
           '" Customer_ID ","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"\n'
           '"c1","u1","01037","São \r\nPaulo ""Centro""","SP"\n', 1_514_800_000)
    _write(f"{land}/2018-01-08/orders_00.csv", ORDERS_HEADER + "\n"
           '"o2","c2","delivered","2018-01-01 11:00:00","","","2018-01-05 10:00:00",""\n', 1_515_400_000)
    return land


def test_first_load_repeat_and_values(spark, scratch):
    land = _landing(scratch)
    lake = Lake(spark, f"{scratch}/lake")
    plan = ingest(spark, land, lake, source_root=scratch)
    assert len(plan.to_load) == 3
    files = {r["source_file"]: r["row_count"] for r in loaded_files(lake).collect()}
    assert files == {"/landing/2018-01-01/orders_00.csv": 2, "/landing/2018-01-01/customers_00.csv": 1,
                     "/landing/2018-01-08/orders_00.csv": 1}
    cust = BronzeStore(lake).entity("customers").collect()[0]
    assert cust["customer_id"] == "c1" and cust["customer_zip_code_prefix"] == "01037"
    assert cust["customer_city"] == 'São \r\nPaulo "Centro"'
    assert cust["run_date"] == "2018-01-01" and cust["source_file"] == "/landing/2018-01-01/customers_00.csv"
    orders = {r["order_id"]: r for r in BronzeStore(lake).entity("orders").where(F.col("run_date") == "2018-01-01").collect()}
    assert orders["o2"]["order_approved_at"] is None and orders["o1"]["order_approved_at"] is None
    assert ingest(spark, land, lake, source_root=scratch).empty
    assert read_manifest(spark, lake).count() == 3


def test_changed_file_is_loaded_again(spark, scratch):
    land = _landing(scratch)
    lake = Lake(spark, f"{scratch}/lake")
    ingest(spark, land, lake, source_root=scratch)
    _write(f"{land}/2018-01-08/orders_00.csv", ORDERS_HEADER + "\n"
           '"o2","c2","delivered","2018-01-01 11:00:00","","","2018-01-06 10:00:00",""\n'
           '"o3","c3","created","2018-01-07 11:00:00","","","",""\n')
    plan = ingest(spark, land, lake, source_root=scratch)
    assert [r["source_file"] for r in plan.to_load] == ["/landing/2018-01-08/orders_00.csv"]
    assert BronzeStore(lake).entity("orders").where(F.col("run_date") == "2018-01-08").count() == 3


def test_a_file_replaced_by_an_older_one_is_loaded(spark, scratch):
    land = _landing(scratch)
    lake = Lake(spark, f"{scratch}/lake")
    ingest(spark, land, lake, source_root=scratch)
    _write(f"{land}/2018-01-08/orders_00.csv", ORDERS_HEADER + "\n"
           '"o9","c9","delivered","2018-01-01 11:00:00","","","2018-01-05 10:00:00",""\n', 1_400_000_000)
    stopped = plan_ingest(spark, land, lake, source_root=scratch)
    assert [r["source_file"] for r in stopped.to_load] == ["/landing/2018-01-08/orders_00.csv"]
    load_files(spark, lake, stopped)  # stopped before the manifest write
    assert not ingest(spark, land, lake, source_root=scratch).to_load
    assert BronzeStore(lake).entity("orders").where("order_id = 'o9'").count() == 1
    assert ingest(spark, land, lake, source_root=scratch).empty


def test_entities_expected_of_a_run_must_be_there(spark, scratch):
    land = _landing(scratch)
    lake = Lake(spark, f"{scratch}/lake")
    for expected in ({"2018-01-08": ["customers"]}, {"2018-01-15": ["orders"]}):
        with pytest.raises(LandingError):
            ingest(spark, land, lake, source_root=scratch, required=expected)
    assert not lake.exists("bronze", "orders")
    ingest(spark, land, lake, source_root=scratch, required={"2018-01-01": ["orders", "customers"], "2018-01-08": ["orders"]})


def test_retry_after_crash_records_without_rewriting(spark, scratch):
    land = _landing(scratch)
    lake = Lake(spark, f"{scratch}/lake")
    stopped = plan_ingest(spark, land, lake, source_root=scratch)
    load_files(spark, lake, stopped)  # stopped before the manifest write
    retry = ingest(spark, land, lake, source_root=scratch)
    assert not retry.to_load and len(retry.to_record) == 3
    assert BronzeStore(lake).entity("orders").count() == 3
    assert read_manifest(spark, lake).count() == 3
    assert ingest(spark, land, lake, source_root=scratch).empty


def test_unknown_file_or_missing_required_entity_fails_before_writing(spark, scratch):
    land = _landing(scratch)
    lake = Lake(spark, f"{scratch}/lake")
    with pytest.raises(LandingError):
        ingest(spark, land, lake, source_root=scratch, required=["orders", "sellers"])
    _write(f"{land}/2018-01-08/mystery_00.csv", '"a"\n"1"\n')
    with pytest.raises(LandingError):
        ingest(spark, land, lake, source_root=scratch)
    assert not lake.exists("bronze", "orders") and not lake.exists("meta", "bronze_manifest")


def test_colliding_headers_are_rejected(spark, scratch):
    land = f"{scratch}/landing"
    _write(f"{land}/2018-01-01/sellers_00.csv", '"Seller_ID"," seller_id ","x","y"\n"1","2","3","4"\n')
    lake = Lake(spark, f"{scratch}/lake")
    with pytest.raises(LandingError):
        ingest(spark, land, lake, source_root=scratch)


GEO_HEADER = "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"


def _large_landing(root):
    """Made-up points; a field of the second file spans lines."""
    points = "".join(f'"{i:05}","-23.5","-46.6","São ""{i}"", Paulo","SP"\n' for i in range(2000))
    _write(f"{root}/landing/2018-01-01/geolocation_00.csv", GEO_HEADER + points)
    _write(f"{root}/landing/2018-01-08/geolocation_00.csv", GEO_HEADER + points + '"99999",,,"Rio\n""de"", Janeiro","RJ"\n')


def test_a_large_file_is_read_by_several_tasks_if_no_field_spans_lines(spark, scratch, monkeypatch):
    _large_landing(scratch)
    monkeypatch.setattr(landing, "LARGE_FILE", 1000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        first, second = (f"{scratch}/landing/{run}/geolocation_00.csv" for run in ("2018-01-01", "2018-01-08"))
        rows = landing.read_csv_text(spark, {f"file://{first}": os.path.getsize(first)})
        assert rows.rdd.getNumPartitions() > 3
        assert rows.where(F.col("geolocation_city") == F.concat(F.lit('São "'), F.col("geolocation_zip_code_prefix").cast("int"), F.lit('", Paulo'))).count() == 2000
        both = landing.read_csv_text(spark, {f"file://{f}": os.path.getsize(f) for f in (first, second)})
        assert both.count() == 4001
        assert both.where("geolocation_state = 'RJ'").first()["geolocation_city"] == 'Rio\n"de", Janeiro'
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stream_loads_each_record_once_across_restarts(spark, scratch, monkeypatch):
    _large_landing(scratch)
    monkeypatch.setattr(landing, "LARGE_FILE", 1000)

    def load():
        stream.start_bronze_stream(spark, f"{scratch}/landing", "geolocation", f"{scratch}/b", f"{scratch}/c", scratch, 1).awaitTermination()
        return {tuple(r) for r in stream.streamed_files(spark, f"{scratch}/b", ["geolocation"]).collect()}

    files = {("geolocation", f"/landing/{run}/geolocation_00.csv", run, n) for run, n in (("2018-01-01", 2000), ("2018-01-08", 2001))}
    assert load() == files
    # A stop after the rows were written, but before the stream noted it.
    os.remove(f"{scratch}/c/geolocation/commits/1")
    os.remove(f"{scratch}/c/geolocation/commits/.1.crc")
    assert load() == files
    _write(f"{scratch}/landing/2018-01-15/geolocation_00.csv", GEO_HEADER + '"00001",,,"Rio","RJ"\n')
    assert load() == files | {("geolocation", "/landing/2018-01-15/geolocation_00.csv", "2018-01-15", 1)}
