"""PageRank over a weighted directed graph held as DataFrames.

Each round reads the previous ranks exactly once: ranks are left-joined to
the normalised out-edges, every joined row emits its contributions (mass
along an edge, or the whole rank of a node without out-edges into a
separate "dangling" group), one aggregate sums them per node, and a window
over the node rows spreads the dangling mass evenly.  The plan therefore
grows by a constant amount per round; every ``check_every`` rounds the rank
table is checkpointed to the shared checkpoint folder, which cuts the
lineage, and one convergence figure is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-11
CHECK_EVERY = 10
MAX_ROUNDS = 500


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    check_every: int = CHECK_EVERY,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Stationary ranks of the walk: with probability ``damping`` follow an
    out-edge in proportion to its weight (or jump anywhere when there is
    none), otherwise jump to a uniformly chosen node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src``, ``dst`` and a
    positive ``weight`` between nodes.  Returns ``node`` and ``rank``,
    summing to 1.
    """
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = (
        edges.join(out, "src")
        .select(F.col("src").alias("node"), "dst", (F.col("weight") / F.col("_out")).alias("_p"))
        .checkpoint()
    )
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("_old"))
    teleport = (1.0 - damping) / n
    contribution = F.struct(
        F.lit(False).alias("dangling"), F.col("dst").alias("key"), (F.col("rank") * F.col("_p")).alias("mass"),
        F.lit(None).cast("double").alias("old"),
    )
    own = F.struct(
        F.lit(False).alias("dangling"), F.col("node").alias("key"), F.lit(0.0).alias("mass"),
        F.col("rank").alias("old"),
    )
    dangling = F.struct(
        F.lit(True).alias("dangling"), F.lit(None).cast(nodes.schema["node"].dataType).alias("key"),
        F.col("rank").alias("mass"), F.lit(None).cast("double").alias("old"),
    )
    everything = Window.partitionBy(F.lit(1))
    for done in range(1, max_rounds + 1):
        joined = ranks.select("node", "rank").join(moves, "node", "left")
        parts = F.when(F.col("dst").isNull(), F.array(own, dangling)).otherwise(F.array(own, contribution))
        flows = joined.select(F.explode(parts).alias("_c")).select("_c.*")
        summed = flows.groupBy("dangling", "key").agg(F.sum("mass").alias("mass"), F.max("old").alias("old"))
        spread = F.max(F.when(F.col("dangling"), F.col("mass"))).over(everything)
        new = summed.select(
            "dangling",
            F.col("key").alias("node"),
            (F.lit(teleport) + F.lit(damping) * (F.col("mass") + F.coalesce(spread, F.lit(0.0)) / F.lit(float(n))))
            .alias("rank"),
            F.col("old").alias("_old"),
        ).where(~F.col("dangling")).drop("dangling")
        ranks = new
        if done % check_every == 0 or done == max_rounds:
            ranks = ranks.checkpoint()
            diff = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            if diff is not None and diff < tol:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    return ranks.select("node", "rank")
