"""Jobs whose output has no single right answer, checked by their stated
bounds or against brute-force versions; plus layer refresh properties and
plan shapes."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.plans import customers, delivery, geography, layout, refresh, reports, sales, silver
from emporium.plans.gold import Gold
from emporium.sources.catalog import name_tables
from emporium.sources.lake import Lake
from emporium.sources.raw import RawTables


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_within_five_percent(spark, root):
    g = Gold.from_raw(spark, root)
    got = {(r["year"], r["month"]): r for r in customers.approx_distinct_customers_monthly_job(spark, root).collect()}
    po = customers.person_orders(g.silver.orders.where(F.col("purchase_ts").isNotNull()), g.silver.customers)
    exact = po.groupBy(F.year("order_purchase_date").alias("y"), F.month("order_purchase_date").alias("m")).agg(
        F.countDistinct("customer_unique_id").alias("p"), F.countDistinct("order_id").alias("o")).collect()
    assert len(exact) == len(got)
    for r in exact:
        a = got[(r["y"], r["m"])]
        assert abs(a["approx_persons"] - r["p"]) <= 0.05 * r["p"]
        assert abs(a["approx_orders"] - r["o"]) <= 0.05 * r["o"]


def test_percentiles_within_rank_error(spark, root):
    g = Gold.from_raw(spark, root)
    vals = (g.fact_logistics.where(F.col("lead_time_days").isNotNull())
            .join(g.dim_customer, "customer_key").groupBy("customer_state")
            .agg(F.collect_list("lead_time_days").alias("v")).collect())
    got = {r["customer_state"]: r for r in delivery.approx_delivery_time_percentiles_job(spark, root).collect()}
    for r in vals:
        v = np.array(r["v"])
        n = len(v)
        out = got[r["customer_state"]]
        assert out["orders"] == n
        for p, q in ((0.5, out["p50"]), (0.9, out["p90"]), (0.99, out["p99"])):
            assert (v <= q).sum() >= p * n - 0.01 * n and (v < q).sum() <= p * n + 0.01 * n


def test_top_products_within_error(spark, root):
    fs = Gold.from_raw(spark, root).fact_sales
    counts = {r["product_key"]: r["count"] for r in fs.groupBy("product_key").count().collect()}
    t = sum(counts.values())
    e = 0.001 * t
    c20 = sorted(counts.values(), reverse=True)[19]
    got = sales.approx_top_products_job(spark, root).collect()
    assert len(got) == 20
    listed = {r["product_key"] for r in got}
    for r in got:
        assert counts[r["product_key"]] >= c20 - e and abs(r["est_items"] - counts[r["product_key"]]) <= e
    assert all(c <= c20 + e for p, c in counts.items() if p not in listed)


def test_category_pagerank_matches_dense_solution(spark, root):
    g = Gold.from_raw(spark, root)
    nodes_df, edges_df = sales.category_copurchase_edges(g.fact_sales, g.dim_product)
    nodes = sorted(r["node"] for r in nodes_df.collect())
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in edges_df.collect():
        w[idx[r["src"]], idx[r["dst"]]] = r["weight"]
    p = np.array([w[i] / w[i].sum() if w[i].sum() > 0 else np.full(n, 1.0 / n) for i in range(n)])
    rank = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = {r["category"]: r["rank"] for r in sales.category_copurchase_pagerank(g.fact_sales, g.dim_product).collect()}
    assert set(got) == set(nodes)
    for c in nodes:
        assert abs(got[c] - rank[idx[c]]) < 1e-8


def test_region_kmeans_is_a_fixed_point(spark, root):
    out = geography.geo_region_kmeans_job(spark, root).collect()
    by = {}
    for r in out:
        by.setdefault(r["cluster"], []).append(r)
    assert sorted(by) == list(range(20))
    pts = silver.Silver.from_raw(spark, root).geolocation
    pos = {r["geolocation_zip_code_prefix"]: (r["lat"], r["lng"]) for r in pts.collect()}
    centers = {}
    for c, rows in by.items():
        cs = {(r["center_lat"], r["center_lng"]) for r in rows}
        assert len(cs) == 1
        centers[c] = cs.pop()
        m = np.mean([pos[r["geolocation_zip_code_prefix"]] for r in rows], axis=0)
        assert np.allclose(m, centers[c], rtol=1e-6)
    for r in out:
        x, y = pos[r["geolocation_zip_code_prefix"]]
        own = (x - r["center_lat"]) ** 2 + (y - r["center_lng"]) ** 2
        assert own <= min((x - a) ** 2 + (y - b) ** 2 for a, b in centers.values()) + 1e-9


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _versions(lake):
    return {(layer, t): lake.table(layer, t).version().number for layer in ("silver", "gold") for t in os.listdir(f"{lake.root}/{layer}")}


@pytest.mark.parametrize("cutoff", ["2017-09-01", "2018-06-30"])
def test_incremental_refreshes_equal_full_ones(spark, root, tmp_path, cutoff):
    lake = Lake(spark, str(tmp_path / "lake"))
    counts = refresh.gold_incremental_refresh_job(spark, root, cutoff, lake.root).collect()
    gold = Gold.from_raw(spark, root)
    stored = silver.StoredSilver(lake)
    for entity in silver.SILVER_ENTITIES:
        assert _same_rows(stored.table(entity), gold.silver.table(entity)), entity
    for row in counts:
        table = getattr(gold, row["table_name"])
        assert _same_rows(lake.table("gold", row["table_name"]).read(), table), row["table_name"]
        assert row["row_count"] == table.count()
    # changed_rows against the gold tables of both moments
    early = Gold(silver.Silver(refresh.DropsUntil(RawTables(spark, root), cutoff)), spark)
    for row in counts:
        now, then = getattr(gold, row["table_name"]), getattr(early, row["table_name"])
        assert row["changed_rows"] == now.exceptAll(then).count(), row["table_name"]
    before = _versions(lake)
    refresh.silver_incremental_refresh(spark, lake, RawTables(spark, root))
    assert set(refresh.gold_incremental_refresh(spark, lake).values()) == {0}
    assert _versions(lake) == before


def test_gold_refresh_rerun_writes_nothing(spark, root, tmp_path):
    lake_root = str(tmp_path / "lake")
    first = {r["table_name"]: r["row_count"] for r in refresh.gold_refresh_job(spark, root, lake_root).collect()}
    assert first["dim_date"] == 3653
    before = _versions(Lake(spark, lake_root))
    second = {r["table_name"]: r["row_count"] for r in refresh.gold_refresh_job(spark, root, lake_root).collect()}
    assert first == second
    assert before == _versions(Lake(spark, lake_root))


def test_zorder_keeps_rows_and_narrows_ranges(spark, root, tmp_path):
    g = Gold.from_raw(spark, root)
    lake = Lake(spark, str(tmp_path / "z"))
    ranges = layout.zorder_cluster(spark, g, lake, files=8).where("table_name = 'fact_logistics'").collect()
    assert sum(r["rows"] for r in ranges) == g.fact_logistics.count()
    # clustered on customer: file ranges of the key do not overlap
    spans = sorted((r["min_customer_key"], r["max_customer_key"]) for r in ranges)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_later_session_finds_the_tables_by_name(spark, root, tmp_path):
    lake_root = str(tmp_path / "lake")
    counts = {(r["database_name"], r["table_name"]): r["row_count"] for r in refresh.lakehouse_catalog_job(spark, root, lake_root).collect()}
    gold = Gold.from_raw(spark, root)
    assert len(counts) == 14 and counts["gold", "fact_sales"] == gold.fact_sales.count()
    named = reports.NamedGold(spark)
    gold.orders = gold.silver.orders
    expected = reports.run_reports(gold)
    for name, report in reports.run_reports(named).items():
        assert report.collect() == expected[name].collect(), name
    plan = reports.delivery_sla(named.fact_logistics)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(date_key#\d+\), \(date_key#\d+ >= 2017-01-01\)\]", plan)
    # A refresh adds no name, and the old ones show its rows.
    lake = Lake(spark, lake_root)
    product = lake.table("gold", "dim_product").read().limit(1).withColumn("product_key", F.lit("made-up"))
    lake.table("gold", "dim_product").upsert(product, ["product_key"])
    assert len(name_tables(spark, lake_root)) == 14
    assert spark.sql("SELECT * FROM gold.dim_product WHERE product_key = 'made-up'").count() == 1
    assert sorted(t.name for t in spark.catalog.listTables("gold")) == sorted(t for d, t in counts if d == "gold")


def test_plans_push_filters_and_avoid_python(spark, root, tmp_path):
    lake_root = str(tmp_path / "lake")
    refresh.gold_refresh_job(spark, root, lake_root)
    lake = Lake(spark, lake_root)
    sla = reports.delivery_sla(lake.table("gold", "fact_logistics").read())
    plan = sla._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(date_key#\d+\), \(date_key#\d+ >= 2017-01-01\)\]", plan)
    assert "ReadSchema: struct<delay_days:int,delivery_status_detail:string,speed_class:string>" in plan
    top = reports.top_categories_job(spark, root)
    text = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text
    for df in (sla, top, reports.monthly_revenue_job(spark, root)):
        t = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in t and "ArrowEvalPython" not in t
