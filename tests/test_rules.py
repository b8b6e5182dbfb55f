"""Boundary rows for the business rules, built here; expected values follow
the rules as documented, NULL branches included."""

import datetime as dt

from pyspark.sql import functions as F

from emporium.entities import ORDERS, PRODUCTS
from emporium.plans import gold, silver

LINEAGE = ("2018-06-04", dt.datetime(2018, 6, 4, 6, 0, 0), "/landing/x.csv")


def _orders(spark, rows):
    cols = list(ORDERS.columns) + ["run_date", "ingested_at", "source_file"]
    return spark.createDataFrame([r + LINEAGE for r in rows], ", ".join(f"{c} string" if c != "ingested_at" else f"{c} timestamp" for c in cols))


ORDER_ROWS = [
    # id, status, purchase, delivered, estimated, lead, delay, on time, status label, speed
    ("o1", "delivered", "2018-01-01 00:01:00", "2018-01-03 23:59:00", "2018-01-10 00:00:00", 2, -7, True, "Delivered OnTime", "Flash (<48h)"),
    ("o2", "delivered", "2018-01-01 23:59:00", "2018-01-04 00:00:00", "2018-01-04 00:00:00", 3, 0, True, "Delivered OnTime", "Standard (1w)"),
    ("o3", "delivered", "2018-01-01 10:00:00", "2018-01-08 15:00:00", "2018-01-08 00:00:00", 7, 0, False, "Delivered OnTime", "Standard (1w)"),
    ("o4", "delivered", "2018-01-01 10:00:00", "2018-01-09 09:00:00", "2018-01-08 00:00:00", 8, 1, False, "Delivered Late", "Slow (>1w)"),
    ("o5", "delivered", "2018-01-01 10:00:00", None, "2018-01-08 00:00:00", None, None, False, "Delivered OnTime", "Slow (>1w)"),
    ("o6", "canceled", "2018-01-01 10:00:00", None, "2018-01-08 00:00:00", None, None, False, "Canceled", "Slow (>1w)"),
    ("o7", "shipped", "2018-05-01 10:00:00", None, "2018-05-31 00:00:00", None, None, False, "Delayed In Transit", "Slow (>1w)"),
    ("o8", "shipped", "2018-05-01 10:00:00", None, "2018-06-01 00:00:00", None, None, False, "In Transit OnTime", "Slow (>1w)"),
    ("o9", None, "2018-05-01 10:00:00", None, None, None, None, False, "In Transit OnTime", "Slow (>1w)"),
    # impossible and foreign time text reads as NULL
    ("o10", "delivered", "2017-02-30 10:00:00", "31/12/2017 10:00", "n/d", None, None, False, "Delivered OnTime", "Slow (>1w)"),
]


def test_delivery_rules(spark):
    raw = _orders(spark, [(r[0], "c", r[1], r[2], None, None, r[3], r[4]) for r in ORDER_ROWS])
    s = silver.orders(raw)
    f = gold.fact_logistics(s, "2018-06-01 00:00:00")
    got = {r["order_id"]: r for r in s.join(f.select("order_id", "delivery_status_detail", "speed_class"), "order_id").collect()}
    for oid, *_rest in ORDER_ROWS:
        exp = dict(zip(["lead", "delay", "on_time", "status", "speed"], _rest[4:]))
        r = got[oid]
        assert r["lead_time_days"] == exp["lead"], oid
        assert r["delay_days"] == exp["delay"], oid
        assert r["is_on_time_delivery"] == exp["on_time"], oid
        assert r["delivery_status_detail"] == exp["status"], oid
        assert r["speed_class"] == exp["speed"], oid
    assert got["o10"]["purchase_ts"] is None and got["o10"]["order_purchase_date"] is None


def _products(spark, rows):
    cols = list(PRODUCTS.columns) + ["run_date", "ingested_at", "source_file"]
    schema = ", ".join(f"{c} string" if c != "ingested_at" else f"{c} timestamp" for c in cols)
    return spark.createDataFrame([r + LINEAGE for r in rows], schema)


def test_product_rules(spark):
    rows = [
        ("p1", "a", "10", None, " 3 ", "1999", "10", "20", "30"),
        ("p2", "a", None, None, None, "2000", None, "20", "30"),
        ("p3", "a", None, None, None, "9999", "2000", "2000", "2000"),
        ("p4", "a", None, None, None, "10000", "1", "1", "1"),
        ("p5", None, "2.0", "abc", None, None, "1", "1", "1"),
        ("p6", None, None, None, None, "abc", "1,5", "?", "12.5"),
    ]
    out = {r["product_id"]: r for r in silver.products(_products(spark, rows)).collect()}
    assert [out[p]["weight_class"] for p in ["p1", "p2", "p3", "p4", "p5", "p6"]] == [
        "Light", "Medium", "Medium", "Heavy", "Heavy", "Heavy"]
    assert out["p1"]["volume_cm3"] == 6000 and out["p1"]["product_photos_qty"] == 3
    assert out["p2"]["volume_cm3"] == 0
    assert out["p3"]["volume_cm3"] == 8_000_000_000
    assert out["p5"]["weight_g"] == 0 and out["p5"]["product_name_lenght"] is None
    assert out["p6"]["length_cm"] == 0 and out["p6"]["width_cm"] == 0


def test_review_and_payment_rules(spark):
    s = F.col("s")
    df = spark.createDataFrame([("5",), ("4",), ("3",), ("2",), ("1",), (None,), ("5.0",), ("cinco",), ("0",)], "s string")
    labels = [r[0] for r in df.select(silver.rules.sentiment(silver.parse_int(s))).collect()]
    assert labels == ["Positive", "Positive", "Neutral", "Negative", "Negative", "Negative", "Negative", "Negative", "Negative"]
    msgs = spark.createDataFrame([("ok",), ("  ",), ("x",), (None,), ("\U0001F600",)], "m string")
    assert [r[0] for r in msgs.select(silver.rules.has_comment("m")).collect()] == [True, True, False, None, False]
    inst = spark.createDataFrame([("0",), ("1",), ("2",), ("10",), (None,)], "i string")
    assert [r[0] for r in inst.select(silver.rules.is_installment(silver.parse_int("i"))).collect()] == [
        False, False, True, True, None]


def test_money_and_high_ticket(spark):
    df = spark.createDataFrame([("500.00", "50.00"), ("500.01", "1"), (None, "2.00"), ("129,90", "1"), ("R$ 45.00", "1")], "p string, f string")
    out = df.select(
        silver.parse_money("p").alias("price"),
        (silver.parse_money("p") + silver.parse_money("f")).alias("total"),
        silver.rules.is_high_ticket(silver.parse_money("p")).alias("high"),
    ).collect()
    assert str(out[0]["total"]) == "550.00" and out[0]["high"] is False
    assert out[1]["high"] is True
    assert out[2]["total"] is None and out[2]["high"] is False
    assert out[3]["price"] is None and out[4]["price"] is None


def test_calendar(spark):
    d = {r["date_key"]: r for r in gold.dim_date(spark).collect()}
    assert len(d) == 3653
    sunday = d[dt.date(2017, 1, 1)]
    assert (sunday["day_of_week"], sunday["day_name"], sunday["is_weekend"]) == (1, "Sunday", True)
    assert d[dt.date(2017, 11, 1)]["is_holiday_season"] is True
    assert dt.date(2016, 2, 29) in d


def test_zip_prefix_is_exact_text(spark):
    customers = spark.createDataFrame(
        [("c1", "u1", "1037", "x", "SP"), ("c2", "u2", "01037", "y", "SP"), ("c3", "u3", None, "z", "SP")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    geo = spark.createDataFrame([("01037", -23.5, -46.6, "g", "GG"), (None, 1.0, 1.0, "n", "NN")],
                                "geolocation_zip_code_prefix string, lat double, lng double, city string, state string")
    out = {r["customer_key"]: r for r in gold.dim_customer(customers, geo).collect()}
    assert out["c1"]["customer_lat"] is None and out["c2"]["customer_lat"] == -23.5
    assert out["c3"]["customer_lat"] is None and out["c2"]["customer_city"] == "y"
