"""Sales as they were when sold, and words of complaint: against reference SQL and on small tables."""

import pytest
from pyspark.sql import functions as F

from emporium.plans import as_sold, complaints
from emporium.testing import compare_with_sql, duckdb_over

CASES = [
    (as_sold.sales_as_sold_job, as_sold.SALES_AS_SOLD_SQL),
    (complaints.complaint_words_job, complaints.COMPLAINT_WORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    same, message = compare_with_sql(job(spark, root), duckdb_over(root), sql, digits=9)
    assert same, message


def _bronze(spark, key, attribute, rows):
    columns = f"{key} string, {attribute} string, run_date string"
    return spark.createDataFrame(rows, columns).selectExpr("*", "timestamp'2018-12-01' AS ingested_at", "'a.csv' AS source_file")


def test_lines_keep_what_held_when_they_were_sold(spark):
    moves = [("p", "toys", "2018-01-08"), ("p", "toys", "2018-01-15"), ("p", None, "2018-02-05"), ("p", "toys", "2018-03-05")]
    bronze = {
        "products": _bronze(spark, "product_id", "product_category_name", [*moves, moves[0]]),
        "customers": _bronze(spark, "customer_id", "customer_state", [("c", "SP", "2018-01-08"), ("c", "RJ", "2018-02-05")]),
        "sellers": _bronze(spark, "seller_id", "seller_state", []),
    }
    days = [None, "2017-01-01", "2018-01-08", "2018-02-04", "2018-02-05", "2018-03-05"]
    fact = spark.createDataFrame([(str(i), d) for i, d in enumerate(days)], "order_id string, day string").selectExpr(
        "order_id", "'1' AS order_item_id", "CAST(day AS date) AS date_key", "'c' AS customer_key", "'p' AS product_key",
        "'s' AS seller_key", "1.00 AS sales_amount", "2.00 AS total_amount",
    )
    rows = as_sold.sales_as_sold(fact, bronze).orderBy("order_id").collect()
    assert [r.category for r in rows] == ["toys", "toys", "toys", "toys", None, "toys"]
    assert [r.customer_state for r in rows] == ["SP", "SP", "SP", "SP", "RJ", "RJ"]
    assert [r.is_restated for r in rows] == [True, True, True, True, True, False]
    assert {r.seller_state for r in rows} == {None}


def test_words_ignore_case_accents_and_punctuation(spark):
    # Made-up comments.
    texts = ["NÃO chegou!não;Nao", "não 10x 😀", " ... ", ""]
    words = spark.createDataFrame([(t,) for t in texts], "t string").select(complaints.words_of(F.col("t"))).collect()
    assert [r[0] for r in words] == [["nao", "chegou"], ["nao", "10x"], [], []]
