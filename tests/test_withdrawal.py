"""Withdrawn drops leave every table as if they had never arrived."""

from pyspark.sql import functions as F

from emporium.entities import ENTITIES, SILVER_ENTITIES
from emporium.plans.gold import GOLD_TABLES, Gold
from emporium.plans.silver import Silver, StoredSilver
from emporium.plans.withdrawal import JUNE_2018, lake_tables, withdraw_drops, withdraw_drops_job
from emporium.sources.bronze import BronzeStore
from emporium.sources.lake import Lake
from emporium.sources.manifest import read_manifest
from emporium.sources.raw import RawTables


class Others:
    """Raw tables without some drops."""

    def __init__(self, raw, runs):
        self.raw, self.runs = raw, runs

    def entity(self, name):
        return self.raw.entity(name).where(~F.col("run_date").isin(list(self.runs)))


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_withdrawn_drops_leave_no_trace(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw, lake = RawTables(spark, root), Lake(spark, scratch)
    report = {(r.layer, r.table_name): r for r in withdraw_drops_job(spark, root, lake_root=scratch).collect()}

    left = Others(raw, JUNE_2018)
    gold = Gold(Silver(left), spark)
    for name, entity in ENTITIES.items():
        assert same_rows(BronzeStore(lake).entity(name), left.entity(name)), name
        assert report["bronze", entity.raw_table].rows_before == raw.entity(name).count()
    assert read_manifest(spark, lake).where(F.col("run_date").isin(list(JUNE_2018))).isEmpty()
    for name in SILVER_ENTITIES:
        assert same_rows(StoredSilver(lake).table(name), gold.silver.table(name)), name
    for name in GOLD_TABLES:
        assert same_rows(lake.table("gold", name).read(), getattr(gold, name)), name

    old, new = Gold(Silver(raw), spark).silver.orders, gold.silver.orders
    both = old.join(new.select("order_id"), "order_id", "left_semi")
    assert report["silver", "orders"].changed_rows == both.exceptAll(new).count()
    assert report["gold", "dim_date"].changed_rows == 0

    versions = {name: table.version().number for name, (table, _) in lake_tables(lake).items()}
    withdraw_drops(lake, JUNE_2018[:15])
    assert versions == {name: table.version().number for name, (table, _) in lake_tables(lake).items()}
