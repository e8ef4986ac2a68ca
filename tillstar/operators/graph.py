"""Iterative graph algorithms as DataFrame jobs.

Each round is a join of the edge list with the current vertex values and a
grouped aggregate.  The loop on the driver only decides when to stop (one
small aggregate per check); vertex values never leave the executors.
Every round's vertex table is written into the session's checkpoint folder: a
round reads the previous one more than once, so without the cut the plan would
double each round, and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import fresh_dir


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component = the smallest vertex id reachable from the vertex.

    Min-label propagation with shortcutting: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label, which roughly halves the distance labels must travel.  Labels only
    ever fall, so the loop ends, and it runs until no label changes.  They are
    stored as files, whose size the planner knows: a small table of labels is
    broadcast instead of shuffled several times a round.
    """
    spark, path = edges.sparkSession, fresh_dir(edges.sparkSession, "component-labels")

    def stored(labels: DataFrame, round_no: int) -> DataFrame:
        labels.write.parquet(f"{path}/{round_no}")
        return spark.read.schema(labels.schema).parquet(f"{path}/{round_no}")

    both = _both_directions(edges).persist()
    labels = stored(vertices.select(F.col("id"), F.col("id").alias("label")), 0)
    for round_no in count(1):
        from_neighbours = (both.join(labels.withColumnRenamed("id", "src"), "src")
                           .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("nbr")))
        stepped = (labels.join(from_neighbours, "id", "left")
                   .select("id", F.col("label").alias("previous"), F.least("label", F.coalesce("nbr", "label")).alias("label")))
        hop = stepped.select(F.col("id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = stored(stepped.join(hop, "label", "left")
                        .select("id", "previous", F.least("label", F.coalesce("label_of_label", "label")).alias("label")), round_no)
        labels = jumped.select("id", "label")
        if jumped.where("label <> previous").isEmpty():
            break
    both.unpersist()
    return labels.withColumnRenamed("label", "component")


def settled(change: float, previous: float, enough: float) -> bool:
    """Whether an iteration whose total change must shrink each round is as close to its limit as it can get.

    Sums of doubles depend on their order, so on a large graph the change stops
    shrinking above any fixed bound: from there on it is rounding alone.
    """
    return change <= enough or change >= previous


def weighted_pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                      tol: float = 1e-9, check_every: int = 2) -> DataFrame:
    """(id, rank) of a weighted directed graph; vertices without out-links jump uniformly.

    ``edges`` holds (src, dst, weight).  Iterates the power method until every
    rank is within ``tol`` of its limit, relative to the smallest rank there
    can be, ``(1 - damping) / n``, or until only rounding changes the ranks;
    ranks sum to 1.  Each round shrinks the distance to the limit by
    ``damping`` at least, so the loop ends.  It starts with each vertex's share
    of all link weights, which is near the limit if links go both ways.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    # Links stay where their source is; a round moves ranks and sums only.
    links = edges.select("src", "dst", "weight").repartition("src").persist()
    out_weight = links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").cast("double").alias("out"))
    ranks = vertices.select("id").join(out_weight, "id", "left").checkpoint()
    total = ranks.agg(F.sum("out")).first()[0]
    start = F.coalesce("out", F.lit(0.0)) / F.lit(total) if total else F.lit(1.0 / n)
    ranks = ranks.select("id", "out", start.alias("rank"))
    teleport = (1.0 - damping) / n
    # Remaining distance is at most damping / (1 - damping) times the last total change.
    enough = max(tol * teleport * (1.0 - damping) / damping, 1e-15)
    previous = float("inf")
    for round_no in count(1):
        passed_on = ranks.where("out is not null").select(F.col("id").alias("src"), (F.col("rank") / F.col("out")).alias("share"))
        # The vertices are the smaller side; hashing them spares sorting all links each round.
        flow = (links.join(passed_on.hint("shuffle_hash"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("weight")).alias("flow")))
        dangling = ranks.filter("out is null").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d"))
        updated = (ranks.join(flow, "id", "left").crossJoin(F.broadcast(dangling))
                   .select("id", "out", "rank",
                           (F.lit(teleport) + F.lit(damping) * (F.coalesce("flow", F.lit(0.0))
                                                                + F.col("d") / F.lit(n))).alias("new_rank")))
        updated = updated.checkpoint()
        ranks = updated.select("id", "out", F.col("new_rank").alias("rank"))
        if round_no % check_every == 0:
            change = updated.agg(F.sum(F.abs(F.col("new_rank") - F.col("rank")))).first()[0]
            if settled(change, previous, enough):
                break
            previous = change
    links.unpersist()
    return ranks.select("id", "rank")
