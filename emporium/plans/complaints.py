"""What customers complain about: words that set negative reviews apart in each product category.

Words are compared in lower case and without accents.  Spark has no Unicode decomposition, so that one step is a
vectorized function over the comments; everything after it stays in Spark's own operators.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporium.functions.rules import NEGATIVE
from emporium.plans.gold import GOLD_CTES, Gold
from emporium.sources.lake import shared_folder


@F.pandas_udf(StringType())
def decomposed(texts: pd.Series) -> pd.Series:
    """Canonical decomposition: accents become characters of their own."""
    return pd.Series([None if t is None else unicodedata.normalize("NFD", t) for t in texts], dtype=object)


def words_of(text: Column) -> Column:
    """The distinct words of ``text``: letters and decimal digits between any other characters."""
    bare = F.regexp_replace(decomposed(F.lower(text)), r"\p{M}+", "")
    return F.array_distinct(F.regexp_extract_all(bare, F.lit(r"[\p{L}\p{Nd}]+"), 0))


def complaint_words(order_reviews: DataFrame, fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category and word of its negative reviews: how many negative and other reviews have it, and the lift.

    A review counts once in each category among its order's lines; reviews without a word don't count.
    """
    commented = order_reviews.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL")
    worded = commented.select(
        "order_id",
        (F.col("sentiment") == NEGATIVE).alias("negative"),
        words_of(F.concat_ws("\n", "review_comment_title", "review_comment_message")).alias("words"),
    )
    lines = fact_sales.select("order_id", "product_key").join(dim_product.select("product_key", "category"), "product_key")
    shared_folder(order_reviews.sparkSession)
    # Stored once: both the reviews and their words are counted from it.
    placed = worded.join(lines.select("order_id", "category").distinct(), "order_id").drop("order_id").checkpoint()

    negative, other = F.count_if("negative"), F.count_if(~F.col("negative"))
    reviews = placed.where(F.size("words") > 0).groupBy(F.col("category").alias("of")).agg(
        negative.alias("all_negative"), other.alias("all_other")
    )
    counted = (
        placed.select("category", "negative", F.explode("words").alias("word"))
        .groupBy("category", "word")
        .agg(negative.alias("negative_reviews"), other.alias("other_reviews"))
        .where("negative_reviews > 0")
    )
    share = F.col("negative_reviews") / F.col("all_negative")
    lift = F.when(F.col("other_reviews") > 0, share / (F.col("other_reviews") / F.col("all_other")))
    return counted.join(reviews, F.col("category").eqNullSafe(F.col("of"))).select(
        "category", "word", "negative_reviews", "other_reviews", lift.alias("lift")
    )


def complaint_words_job(spark: SparkSession, root: str) -> DataFrame:
    """The words of negative reviews per product category, with how much more often these have them than other reviews."""
    g = Gold.from_raw(spark, root)
    return complaint_words(g.silver.order_reviews, g.fact_sales, g.dim_product)


COMPLAINT_WORDS_SQL = f"""WITH {GOLD_CTES},
worded AS (
  SELECT order_id, sentiment = 'Negative' AS negative, list_distinct(regexp_extract_all(
           strip_accents(lower(concat_ws(chr(10), review_comment_title, review_comment_message))), '[\\p{{L}}\\p{{Nd}}]+')) AS words
  FROM silver_order_reviews
),
placed AS (
  SELECT category, negative, words FROM worded
  JOIN (SELECT DISTINCT f.order_id, p.category FROM fact_sales f JOIN dim_product p USING (product_key)) USING (order_id)
  WHERE len(words) > 0
),
totals AS (
  SELECT category, count(*) FILTER (negative) AS all_negative, count(*) FILTER (NOT negative) AS all_other FROM placed GROUP BY category
),
counted AS (
  SELECT category, word, count(*) FILTER (negative) AS negative_reviews, count(*) FILTER (NOT negative) AS other_reviews
  FROM (SELECT category, negative, unnest(words) AS word FROM placed) GROUP BY category, word
)
SELECT c.category, word, negative_reviews, other_reviews,
  CASE WHEN other_reviews > 0 THEN (negative_reviews / all_negative) / (other_reviews / all_other) END AS lift
FROM counted c JOIN totals t ON c.category IS NOT DISTINCT FROM t.category WHERE negative_reviews > 0
"""
