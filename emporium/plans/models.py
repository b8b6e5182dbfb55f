"""Predictive jobs: late delivery, low review scores and category demand.

The classifiers are Spark MLlib models trained on the cluster.  Rows are
split by purchase date: orders bought before the cut-off train the model,
later orders are scored, so the reported quality is on orders the model has
not seen.  Features are only facts known at the moment the prediction is
meant for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.gold import Gold

HOLDOUT_FROM = "2018-07-01"
FORECAST_MONTHS = 3
TREND_MONTHS = 12


MISSING = -1.0e6


def _with_filled(df: DataFrame, numeric: list[str]) -> DataFrame:
    # trees split a far-away constant off cleanly, so it stands for "unknown"
    return df.select(
        *[c for c in df.columns if c not in numeric],
        *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in numeric],
    )


def _classifier(train: DataFrame, categorical: list[str], numeric: list[str], label: str, seed: int = 11):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    indexer = StringIndexer(
        inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep", stringOrderType="alphabetAsc"
    ).fit(train)
    # Trees need a bin for every category, the one for unseen values included.
    bins = max([64, *(len(labels) + 1 for labels in indexer.labelsArray)])
    assembler = VectorAssembler(
        inputCols=[f"{c}_ix" for c in categorical] + numeric, outputCol="_features", handleInvalid="keep"
    )
    gbt = GBTClassifier(
        featuresCol="_features", labelCol=label, maxIter=60, maxDepth=4, maxBins=bins, stepSize=0.1, seed=seed
    )
    return Pipeline(stages=[indexer, assembler, gbt]).fit(train)


def _positive_probability():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))[1]


def _order_features(g: Gold) -> DataFrame:
    """Facts known when an order is placed: promise, calendar, places, goods."""
    s = g.silver
    o = s.orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_ts",
        "order_purchase_date",
        "delay_days",
        ((F.unix_micros("estimated_ts") - F.unix_micros("purchase_ts")) / F.lit(8.64e10)).alias("promised_days"),
        F.month("order_purchase_date").cast("double").alias("purchase_month"),
        F.dayofweek("order_purchase_date").cast("double").alias("purchase_weekday"),
        F.hour("purchase_ts").cast("double").alias("purchase_hour"),
    )
    lines = (
        g.fact_sales.select("order_id", "product_key", "seller_key", "sales_amount", "freight_amount")
        .join(g.dim_product.select("product_key", "category", "weight_g", "volume_cm3"), "product_key", "left")
        .join(g.dim_seller.select("seller_key", "seller_state", "seller_lat", "seller_lng"), "seller_key", "left")
    )
    per_order = lines.groupBy("order_id").agg(
        F.count("*").cast("double").alias("n_lines"),
        F.sum("sales_amount").cast("double").alias("price"),
        F.sum("freight_amount").cast("double").alias("freight"),
        F.sum("weight_g").cast("double").alias("weight"),
        F.sum("volume_cm3").cast("double").alias("volume"),
        F.min("category").alias("category"),
        F.min("seller_state").alias("seller_state"),
        F.avg("seller_lat").alias("seller_lat"),
        F.avg("seller_lng").alias("seller_lng"),
        F.count_distinct("seller_key").cast("double").alias("n_sellers"),
    )
    c = g.dim_customer.select(
        F.col("customer_key").alias("customer_id"), "customer_state", "customer_lat", "customer_lng"
    )
    return o.join(per_order, "order_id", "left").join(c, "customer_id", "left")


ORDER_CATEGORICAL = ["category", "seller_state", "customer_state"]
ORDER_NUMERIC = [
    "promised_days",
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
    "n_lines",
    "price",
    "freight",
    "weight",
    "volume",
    "seller_lat",
    "seller_lng",
    "customer_lat",
    "customer_lng",
    "n_sellers",
]


def late_delivery_model(g: Gold, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    """Probability that a delivered order arrives after its promised date,
    for the orders bought on or after ``holdout_from``."""
    rows = _order_features(g).where(
        (F.col("order_status") == "delivered") & F.col("delay_days").isNotNull()
    ).withColumn("label", (F.col("delay_days") > 0).cast("double"))
    cut = F.lit(holdout_from).cast("date")
    train = rows.where(F.col("order_purchase_date") < cut)
    holdout = rows.where(F.col("order_purchase_date") >= cut)
    model = _classifier(_with_filled(train, ORDER_NUMERIC), ORDER_CATEGORICAL, ORDER_NUMERIC, "label")
    scored = model.transform(_with_filled(holdout, ORDER_NUMERIC))
    return scored.select("order_id", _positive_probability().alias("p_late"))


def review_score_model(g: Gold, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    """Probability that a review scores 2 or less, for orders bought on or
    after ``holdout_from``.

    A logistic regression on how the delivery went (delay and lead days,
    delivery status, cancellation) and the order's value and size; the
    review's own score, text and dates are not used.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    s = g.silver
    logistics = g.fact_logistics.select(
        "order_id",
        F.col("lead_time_days").cast("double").alias("_lead"),
        F.col("delay_days").cast("double").alias("_delay"),
        "delivery_status_detail",
    )
    lines = g.fact_sales.groupBy("order_id").agg(
        F.count("*").cast("double").alias("_lines"),
        F.log1p(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double")).alias("_log_total"),
    )
    orders = s.orders.where(F.col("purchase_ts").isNotNull()).select("order_id", "order_purchase_date", "order_status")
    reviews = s.order_reviews.where(F.col("review_score").isNotNull()).select("review_id", "order_id", "review_score")
    rows = reviews.join(orders, "order_id").join(logistics, "order_id", "left").join(lines, "order_id", "left")
    status = F.col("delivery_status_detail")
    rows = rows.select(
        "review_id",
        "order_purchase_date",
        (F.col("review_score") <= 2).cast("double").alias("label"),
        F.coalesce("_delay", F.lit(0.0)).alias("delay"),
        F.col("_delay").isNull().cast("double").alias("delay_unknown"),
        F.greatest(F.coalesce("_delay", F.lit(0.0)), F.lit(0.0)).alias("days_late"),
        F.coalesce("_lead", F.lit(-1.0)).alias("lead_days"),
        (F.col("order_status") == "delivered").cast("double").alias("delivered"),
        (F.col("order_status") == "canceled").cast("double").alias("canceled"),
        F.coalesce(status == "Delivered Late", F.lit(False)).cast("double").alias("delivered_late"),
        F.coalesce(status == "Delayed In Transit", F.lit(False)).cast("double").alias("delayed_in_transit"),
        F.coalesce("_lines", F.lit(0.0)).alias("lines"),
        F.coalesce("_log_total", F.lit(0.0)).alias("log_total"),
    )
    features = [c for c in rows.columns if c not in ("review_id", "order_purchase_date", "label")]
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    cut = F.lit(holdout_from).cast("date")
    model = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100).fit(
        assembled.where(F.col("order_purchase_date") < cut)
    )
    scored = model.transform(assembled.where(F.col("order_purchase_date") >= cut))
    return scored.select("review_id", _positive_probability().alias("p_low"))


def category_demand_forecast(
    monthly: DataFrame, horizon: int = FORECAST_MONTHS, trend_months: int = TREND_MONTHS
) -> DataFrame:
    """Next months' lines and revenue per category from its monthly series.

    A least-squares line through each category's last ``trend_months``
    months (built-in ``regr_slope`` / ``regr_intercept`` aggregates, months
    without sales counted as 0) is extended ``horizon`` months past the last
    month of the whole series; forecasts never go below 0.
    """
    m = monthly.select(
        "category", F.make_date("year", "month", F.lit(1)).alias("month_start"), "items", "gmv"
    )
    last = m.agg(F.max("month_start")).first()[0]
    if last is None:
        return m.sparkSession.createDataFrame(
            [], "category string, month_start date, months_ahead int, forecast_items double, forecast_gmv double"
        )
    last_col = F.lit(last)
    t = F.months_between("month_start", last_col).cast("int")
    recent = m.where(t > -trend_months).withColumn("_t", t)
    # every category gets every month of the window, with 0 where it sold nothing
    grid = m.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(-trend_months + 1), F.lit(0))).alias("_t")
    )
    sold = recent.select(F.col("category").alias("_category"), F.col("_t").alias("_month"), "items", "gmv")
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("_t") == F.col("_month"))
    series = grid.join(sold, same, "left").select(
        "category",
        "_t",
        F.coalesce("items", F.lit(0)).cast("double").alias("_items"),
        F.coalesce("gmv", F.lit(0)).cast("double").alias("_gmv"),
    )
    fit = series.groupBy("category").agg(
        F.regr_slope("_items", "_t").alias("_si"),
        F.regr_intercept("_items", "_t").alias("_ii"),
        F.regr_slope("_gmv", "_t").alias("_sg"),
        F.regr_intercept("_gmv", "_t").alias("_ig"),
    )
    out = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    h = F.col("months_ahead")
    return out.select(
        "category",
        F.add_months(last_col, h).alias("month_start"),
        "months_ahead",
        F.greatest(F.lit(0.0), F.col("_ii") + F.col("_si") * h).alias("forecast_items"),
        F.greatest(F.lit(0.0), F.col("_ig") + F.col("_sg") * h).alias("forecast_gmv"),
    )


def late_delivery_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Late delivery probabilities of the holdout orders, trained from raw tables."""
    return late_delivery_model(Gold.from_raw(spark, root))


def review_score_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Low review score probabilities of the holdout reviews, trained from raw tables."""
    return review_score_model(Gold.from_raw(spark, root))


def category_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Three-month demand forecast per category, from raw tables."""
    from emporium.plans.sales import category_monthly_sales

    g = Gold.from_raw(spark, root)
    return category_demand_forecast(category_monthly_sales(g.fact_sales, g.dim_product, g.dim_date))
