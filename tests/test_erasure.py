"""Erased persons are gone from every layer, and others keep their rows."""

import datetime

from pyspark.sql import functions as F

from emporium.entities import ENTITIES, SILVER_ENTITIES
from emporium.plans.erasure import PERSONAL, erase_persons, folders_to_delete, personal_row_counts
from emporium.plans.gold import GOLD_TABLES, Gold
from emporium.plans.refresh import gold_refresh, silver_refresh
from emporium.plans.silver import Silver, StoredSilver
from emporium.sources.bronze import BronzeStore, append_bronze
from emporium.sources.lake import Lake
from emporium.sources.raw import RawTables

NOON = datetime.datetime(2018, 3, 1, 12)


class Remaining:
    """Raw tables without the rows of some ids, filtered plainly."""

    def __init__(self, raw, customers, orders):
        self.raw, self.ids = raw, {"customer_id": customers, "order_id": orders}

    def entity(self, name):
        rows = self.raw.entity(name)
        return rows.where(~F.col(PERSONAL[name]).isin(self.ids[PERSONAL[name]])) if name in PERSONAL else rows


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_erased_persons_are_gone_for_good(spark, data_dir, scratch):
    raw, lake = RawTables(spark, f"{data_dir}/sf0.001"), Lake(spark, scratch)
    for entity in SILVER_ENTITIES:
        append_bronze(lake, entity, raw.entity(entity))
    silver_refresh(spark, lake, BronzeStore(lake))
    gold_refresh(spark, lake, StoredSilver(lake))

    persons = raw.entity("customers").select("customer_unique_id").distinct().orderBy("customer_unique_id").limit(20).cache()
    asked = [r[0] for r in persons.collect()]
    customers = [r[0] for r in raw.entity("customers").where(F.col("customer_unique_id").isin(asked)).select("customer_id").distinct().collect()]
    orders = [r[0] for r in raw.entity("orders").where(F.col("customer_id").isin(customers)).select("order_id").distinct().collect()]
    assert customers and orders
    erase_persons(lake, persons)

    left = Remaining(raw, customers, orders)
    gold = Gold(Silver(left), spark)
    for entity in SILVER_ENTITIES:
        assert same_rows(BronzeStore(lake).entity(entity), left.entity(entity)), entity
        assert same_rows(StoredSilver(lake).table(entity), gold.silver.table(entity)), entity
    for name in GOLD_TABLES:
        assert same_rows(lake.table("gold", name).read(), getattr(gold, name)), name
    assert folders_to_delete(lake)

    versions = {name: lake.table("gold", name).version().number for name in GOLD_TABLES}
    silver_refresh(spark, lake, BronzeStore(lake))
    gold_refresh(spark, lake, StoredSilver(lake))
    erase_persons(lake, persons)
    assert versions == {name: lake.table("gold", name).version().number for name in GOLD_TABLES}


def lines(spark, entity, *rows):
    """Made-up bronze rows: the values given, and text in all other columns."""
    columns = ENTITIES[entity].columns
    full = [tuple(row.get(c, "2018-01-02 03:04:05") for c in columns) + (row["run_date"], NOON, f"{entity}.csv") for row in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in columns) + ", run_date string, ingested_at timestamp, source_file string")


def test_erasure_removes_rows_by_id_and_leaves_nothing_to_refresh(spark, scratch):
    lake, old, new = Lake(spark, scratch), "2018-01-01", "2018-02-01"
    people = [{"customer_id": f"c{i}", "customer_unique_id": f"person{i}", "run_date": old} for i in (1, 2)]
    orders = [{"order_id": f"o{i}", "customer_id": f"c{i}", "run_date": old} for i in (1, 2)]
    filed = [("both", "o2", old), ("both", "o1", new), ("own", "o1", old), ("other", "o2", old)]
    reviews = [{"review_id": review, "order_id": order, "run_date": run} for review, order, run in filed]
    rows = {"customers": people, "orders": orders, "order_items": orders, "order_payments": orders, "order_reviews": reviews}
    for entity in SILVER_ENTITIES:
        append_bronze(lake, entity, lines(spark, entity, *rows.get(entity, [{"run_date": old}])))
    silver_refresh(spark, lake, BronzeStore(lake))
    gold_refresh(spark, lake, StoredSilver(lake))
    assert {tuple(r) for r in StoredSilver(lake).order_reviews.select("review_id", "order_id").collect()} == {("both", "o1"), ("own", "o1"), ("other", "o2")}

    erase_persons(lake, spark.createDataFrame([("person1",)], "customer_unique_id string"))
    assert {tuple(r) for r in StoredSilver(lake).order_reviews.select("review_id", "order_id").collect()} == {("both", "o2"), ("other", "o2")}
    assert set(personal_row_counts(lake).values()) == {1, 2}
    gold = Gold(Silver(BronzeStore(lake)), spark)
    for name in GOLD_TABLES:
        assert same_rows(lake.table("gold", name).read(), getattr(gold, name)), name

    versions = {name: version.number for name, version in StoredSilver(lake).versions.items()}
    silver_refresh(spark, lake, BronzeStore(lake))
    assert versions == {name: version.number for name, version in StoredSilver(lake).versions.items()}
