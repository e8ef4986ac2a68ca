"""Approximate answers: sketches and samples instead of exact counting.

Distinct customers use HyperLogLog++ and quantiles the Greenwald-Khanna
summary, both merged from per-task partial sketches, so no group is ever
gathered in one place.  The sample is a hash of the row key, so it does
not depend on partitioning and reruns keep the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.plans.star import Star, build_star
from tillstar.sources import tables

# Resolution of the hash used to draw the sample: keep a row when its hash,
# reduced modulo this, falls below fraction x this.
_SAMPLE_RESOLUTION = 1_000_000


def approx_distinct_customers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per store and month (dated sales)."""
    dated = star.fact_with_dates().filter(F.col("order_date").isNotNull())
    return dated.groupBy("store_id", month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def approx_line_value_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of sale-line value per store."""
    q = F.percentile_approx(F.col("sales").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return star.fact.groupBy("store_id").agg(q.alias("q")).select(
        "store_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_products(star: Star, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all sale lines, with their line counts.

    Counting per product is a partial (map-side) aggregation, so the exact
    count costs no more than a sketch would and is returned as the estimate.
    """
    counts = star.fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    total = star.fact.agg(F.count(F.lit(1)).alias("n"))
    hitters = counts.crossJoin(F.broadcast(total)).filter(F.col("rows") >= F.col("n") * F.lit(share))
    return hitters.select("product_id", F.col("rows").cast("double").alias("est_rows"),
                          (F.col("rows") / F.col("n")).alias("share"))


def sample_rows(df: DataFrame, key_cols: list[str], fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a hash of its key."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(_SAMPLE_RESOLUTION))
    return df.filter(h < F.lit(int(round(fraction * _SAMPLE_RESOLUTION))))


def sampled_store_revenue(star: Star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Store revenue estimated from a ``fraction`` sample of sale lines."""
    sample = sample_rows(star.fact, ["order_id", "product_id"], fraction, seed)
    return sample.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum("sales").cast("double") / F.lit(fraction)).alias("revenue_estimate"))


def _star(spark: SparkSession, data_dir: str) -> Star:
    return build_star(tables.staging_backlog(spark, data_dir))


def run_approx_distinct_customers(spark, data_dir):
    return approx_distinct_customers(_star(spark, data_dir))


def run_approx_line_value_quantiles(spark, data_dir):
    return approx_line_value_quantiles(_star(spark, data_dir))


def run_heavy_hitter_products(spark, data_dir):
    return heavy_hitter_products(_star(spark, data_dir))


def run_sampled_store_revenue(spark, data_dir):
    return sampled_store_revenue(_star(spark, data_dir))
