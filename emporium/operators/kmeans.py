"""K-means clustering refined to a fixed point.

Spark MLlib's k-means (k-means|| seeding) gives the starting centres.  Lloyd
steps then alternate, on the cluster, between assigning every point to its
nearest centre (one built-in expression over the ``k`` centres, inside
whole-stage code generation) and recomputing each centre as the mean of its
points (a map-side combined aggregate).  Only the ``k`` centres travel to
the driver.  The loop stops when no centre moves, so every point is nearest
to its own centre and every centre is the mean of its members.  A centre
left without points is moved to the point farthest from its centre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 500


def nearest_center(x: Column, y: Column, centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    cands = [
        F.struct(
            (F.pow(x - F.lit(cx), 2) + F.pow(y - F.lit(cy), 2)).alias("d"),
            F.lit(i).alias("c"),
        )
        for i, (cx, cy) in enumerate(centers)
    ]
    return F.array_min(F.array(*cands))["c"]


def _distance_to_own(x: Column, y: Column, centers: list[tuple[float, float]], cluster: Column) -> Column:
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centers]), cluster + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centers]), cluster + 1)
    return F.pow(x - cx, 2) + F.pow(y - cy, 2)


def _initial_centers(points: DataFrame, x: str, y: str, k: int, seed: int) -> list[tuple[float, float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=20).fit(vec)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def kmeans_fixed_point(
    points: DataFrame,
    x: str,
    y: str,
    k: int,
    seed: int = 7,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Add ``cluster``, ``center_<x>`` and ``center_<y>`` to every point.

    ``points`` holds non-NULL coordinates.  It is checkpointed once to the
    shared checkpoint folder so the rounds do not recompute its lineage.
    """
    pts = points.checkpoint()
    n = pts.count()
    k = min(k, n)
    if k == 0:
        return pts.select("*", F.lit(None).cast("int").alias("cluster"),
                          F.lit(None).cast("double").alias("center_lat"),
                          F.lit(None).cast("double").alias("center_lng"))
    centers = _initial_centers(pts, x, y, k, seed)
    X, Y = F.col(x), F.col(y)
    for _ in range(max_rounds):
        assigned = pts.withColumn("cluster", nearest_center(X, Y, centers))
        stats = {
            r["cluster"]: (r["mx"], r["my"])
            for r in assigned.groupBy("cluster").agg(F.avg(X).alias("mx"), F.avg(Y).alias("my")).collect()
        }
        new_centers = []
        for i in range(k):
            if i in stats:
                new_centers.append((float(stats[i][0]), float(stats[i][1])))
            else:
                far = (
                    assigned.withColumn("_d", _distance_to_own(X, Y, centers, F.col("cluster")))
                    .orderBy(F.col("_d").desc(), X, Y)
                    .select(X, Y)
                    .first()
                )
                new_centers.append((float(far[0]), float(far[1])))
        # Sums depend on the order of their parts, so equal centres may differ in the last digits.
        moved = max(abs(a - b) for new, old in zip(new_centers, centers) for a, b in zip(new, old))
        centers = new_centers
        if moved < 1e-10:
            break
    else:
        raise RuntimeError(f"clusters still change after {max_rounds} rounds")
    assigned = pts.withColumn("cluster", nearest_center(X, Y, centers))
    table = F.array(*[F.struct(F.lit(cx).alias("cx"), F.lit(cy).alias("cy")) for cx, cy in centers])
    chosen = F.element_at(table, F.col("cluster") + 1)
    return assigned.select(
        "*", chosen["cx"].alias(f"center_{x}"), chosen["cy"].alias(f"center_{y}")
    ).withColumn("cluster", F.col("cluster").cast("int"))
