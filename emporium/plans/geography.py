"""Geography: prefix centroids, invalid points, unmatched customer zips and
k-means regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.parsing import is_unparsable, parse_coordinate
from emporium.operators.kmeans import kmeans_fixed_point
from emporium.plans.silver import SILVER_CTES, Silver, _coord_sql
from emporium.sources.raw import RawTables

# The map box of valid points, in degrees.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -33.0)
REGIONS = 20


def geo_centroid(geolocation_raw: DataFrame) -> DataFrame:
    """Mean position of each zip prefix over its distinct landed points.

    A file written twice counts once (``ingested_at`` is ignored) and so do
    repeats inside one file; points off the map are included.
    """
    cols = [c for c in geolocation_raw.columns if c != "ingested_at"]
    pts = geolocation_raw.select(*cols).distinct().select(
        "geolocation_zip_code_prefix",
        parse_coordinate("geolocation_lat").alias("_lat"),
        parse_coordinate("geolocation_lng").alias("_lng"),
    )
    both = F.col("_lat").isNotNull() & F.col("_lng").isNotNull()
    return pts.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.when(both, 1)).alias("points"),
        F.avg(F.when(both, F.col("_lat"))).alias("lat"),
        F.avg(F.when(both, F.col("_lng"))).alias("lng"),
    )


def geolocation_invalid_coordinates(
    geolocation_raw: DataFrame,
    lat_range: tuple[float, float] = LAT_RANGE,
    lng_range: tuple[float, float] = LNG_RANGE,
) -> DataFrame:
    """Per zip prefix with invalid points: rows, invalid rows and unparsable rows."""
    lat, lng = parse_coordinate("geolocation_lat"), parse_coordinate("geolocation_lng")
    invalid = (
        lat.isNull()
        | lng.isNull()
        | ~lat.between(*lat_range)
        | ~lng.between(*lng_range)
        | ((lat == 0) & (lng == 0))
    )
    unparsable = is_unparsable("coordinate", "geolocation_lat") | is_unparsable("coordinate", "geolocation_lng")
    agg = geolocation_raw.groupBy("geolocation_zip_code_prefix").agg(
        F.count("*").alias("rows"),
        F.count(F.when(invalid, 1)).alias("invalid_rows"),
        F.count(F.when(unparsable, 1)).alias("unparsable_rows"),
    )
    return agg.where(F.col("invalid_rows") > 0)


def geo_unmatched_zips(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per state: customers, those without coordinates, and those that a
    restored leading zero would match."""
    prefixes = geolocation.select(F.col("geolocation_zip_code_prefix").alias("_p")).distinct()
    exact = prefixes.select(F.col("_p").alias("customer_zip_code_prefix"), F.lit(True).alias("_exact"))
    padded = prefixes.select(F.col("_p").alias("_padded"), F.lit(True).alias("_fixable"))
    c = customers.select("customer_state", "customer_zip_code_prefix")
    c = c.join(exact, "customer_zip_code_prefix", "left")
    c = c.withColumn("_padded", F.lpad("customer_zip_code_prefix", 5, "0")).join(padded, "_padded", "left")
    unmatched = F.col("_exact").isNull()
    short = unmatched & (F.char_length("customer_zip_code_prefix") < 5)
    return c.groupBy("customer_state").agg(
        F.count("*").alias("customers"),
        F.count(F.when(unmatched, 1)).alias("unmatched"),
        F.count(F.when(short, 1)).alias("short_unmatched"),
        F.count(F.when(short & F.col("_fixable").isNotNull(), 1)).alias("short_fixable"),
    )


def geo_region_kmeans(
    geolocation: DataFrame,
    k: int = REGIONS,
    lat_range: tuple[float, float] = LAT_RANGE,
    lng_range: tuple[float, float] = LNG_RANGE,
    seed: int = 7,
) -> DataFrame:
    """Zip prefixes inside the map box grouped into ``k`` regions by position,
    each region centred on the mean of its members."""
    pts = geolocation.where(F.col("lat").between(*lat_range) & F.col("lng").between(*lng_range)).select(
        "geolocation_zip_code_prefix", "lat", "lng"
    )
    return kmeans_fixed_point(pts, "lat", "lng", k, seed=seed).select(
        "geolocation_zip_code_prefix", "cluster", "center_lat", "center_lng"
    )


def geo_centroid_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean position per zip prefix from the raw points."""
    return geo_centroid(RawTables(spark, root).entity("geolocation"))


def geolocation_invalid_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Invalid raw geolocation points per zip prefix."""
    return geolocation_invalid_coordinates(RawTables(spark, root).entity("geolocation"))


def geo_unmatched_zips_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers without coordinates per state, from raw tables."""
    s = Silver.from_raw(spark, root)
    return geo_unmatched_zips(s.customers, s.geolocation)


def geo_region_kmeans_job(spark: SparkSession, root: str) -> DataFrame:
    """Twenty k-means regions of zip prefixes, from raw tables."""
    return geo_region_kmeans(Silver.from_raw(spark, root).geolocation)


# Reference SQL (DuckDB dialect) over the raw tables; see plans.silver.
GEO_CENTROID_SQL = f"""
SELECT geolocation_zip_code_prefix, count(CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN 1 END) AS points,
  avg(CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lat END) AS lat,
  avg(CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lng END) AS lng
FROM (SELECT geolocation_zip_code_prefix, {_coord_sql('geolocation_lat')} AS lat, {_coord_sql('geolocation_lng')} AS lng
      FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
              geolocation_state, run_date, source_file FROM geolocation))
GROUP BY 1"""

GEOLOCATION_INVALID_COORDINATES_SQL = f"""
SELECT geolocation_zip_code_prefix, count(*) AS rows, count(CASE WHEN bad THEN 1 END) AS invalid_rows,
  count(CASE WHEN unparsable THEN 1 END) AS unparsable_rows
FROM (SELECT geolocation_zip_code_prefix,
        coalesce(lat IS NULL OR lng IS NULL OR lat NOT BETWEEN -35 AND 6 OR lng NOT BETWEEN -75 AND -33
                 OR (lat = 0 AND lng = 0), true) AS bad,
        (geolocation_lat IS NOT NULL AND lat IS NULL) OR (geolocation_lng IS NOT NULL AND lng IS NULL) AS unparsable
      FROM (SELECT *, {_coord_sql('geolocation_lat')} AS lat, {_coord_sql('geolocation_lng')} AS lng FROM geolocation))
GROUP BY 1 HAVING count(CASE WHEN bad THEN 1 END) > 0"""

GEO_UNMATCHED_ZIPS_SQL = f"""WITH {SILVER_CTES},
p AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM silver_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
c AS (SELECT customer_state, customer_zip_code_prefix AS z,
        customer_zip_code_prefix IN (SELECT z FROM p) AS hit,
        lpad(customer_zip_code_prefix, 5, '0') IN (SELECT z FROM p) AS padded_hit
      FROM silver_customers)
SELECT customer_state, count(*) AS customers, count(CASE WHEN NOT coalesce(hit, false) THEN 1 END) AS unmatched,
  count(CASE WHEN NOT coalesce(hit, false) AND length(z) < 5 THEN 1 END) AS short_unmatched,
  count(CASE WHEN NOT coalesce(hit, false) AND length(z) < 5 AND padded_hit THEN 1 END) AS short_fixable
FROM c GROUP BY 1"""
