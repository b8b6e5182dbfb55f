"""One standard name for every spelling of a city.

Spellings differ in case, accents and white space.  Spark has no Unicode decomposition, so that step is a vectorized
function; it sees each distinct spelling once, not every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.sources.raw import RawTables

#: Raw table to its columns of city and state.
CITY_COLUMNS = {
    "customers": ("customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
    "geolocation": ("geolocation_city", "geolocation_state"),
}


@F.pandas_udf(StructType().add("form", "string").add("bare", "string"))
def city_forms(spellings: pd.Series) -> pd.DataFrame:
    """The spelling in lower case with single spaces, and the same without combining marks.

    Letters that merely look alike stay apart: only marks that canonical decomposition splits off are dropped.
    """
    forms = [None if s is None else " ".join(s.lower().split()) for s in spellings]
    bare = [None if f is None else "".join(c for c in unicodedata.normalize("NFD", f) if not unicodedata.combining(c)) for f in forms]
    return pd.DataFrame({"form": forms, "bare": bare}, dtype=object)


def city_names(places: DataFrame) -> DataFrame:
    """``places`` has one row per mention: state and spelling.  Returns one row per distinct pair with its standard name."""
    counted = places.groupBy("state", "spelling").agg(F.count("*").alias("row_count"))
    named = counted.withColumn("city", city_forms("spelling")).select("*", "city.*")
    # A city has few spellings, however many rows they stand in.
    of_form, of_city = Window.partitionBy("state", "bare", "form"), Window.partitionBy("state", "bare")
    ranked = named.withColumn("form_rows", F.sum("row_count").over(of_form))
    standard = F.min(F.struct(-F.col("form_rows"), F.col("form"))).over(of_city)["form"]
    return ranked.select("state", "spelling", standard.alias("standard_name"), "row_count")


def city_names_job(spark: SparkSession, root: str) -> DataFrame:
    """The standard name of every city spelling in the raw customers, sellers and geolocation points."""
    raw = RawTables(spark, root)
    places = None
    for table, (city, state) in CITY_COLUMNS.items():
        found = raw.table(table).select(F.col(state).alias("state"), F.col(city).alias("spelling"))
        places = found if places is None else places.unionByName(found)
    return city_names(places)


CITY_NAMES_SQL = f"""
WITH places AS ({" UNION ALL ".join(f"SELECT {s} AS state, {c} AS spelling FROM {t}" for t, (c, s) in CITY_COLUMNS.items())}),
spellings AS (
  SELECT state, spelling, count(*) AS row_count, trim(regexp_replace(lower(spelling), '\\s+', ' ', 'g')) AS form
  FROM places GROUP BY state, spelling
),
forms AS (
  SELECT state, form, strip_accents(form) AS bare,
         row_number() OVER (PARTITION BY state, strip_accents(form) ORDER BY sum(row_count) DESC, form) AS place
  FROM spellings GROUP BY state, form
)
SELECT s.state, s.spelling, best.form AS standard_name, s.row_count
FROM spellings s
LEFT JOIN forms best ON best.place = 1 AND best.state IS NOT DISTINCT FROM s.state AND best.bare IS NOT DISTINCT FROM strip_accents(s.form)
"""
