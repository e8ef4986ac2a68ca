"""Account for every staged sale: loaded into the fact, repeated or skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.numbers import as_double, round_cents
from tillstar.plans.star import FACT_BY_LINE, FACT_BY_ORDER, build_star
from tillstar.plans.star_sql import STAR_FROM_STAGING_SQL
from tillstar.sources import tables

GRAINS = {"order": FACT_BY_ORDER, "line": FACT_BY_LINE}
_PARTS = ("staged", "loaded", "repeated")


def staging_fact_reconciliation(staging: DataFrame) -> DataFrame:
    """Per fact grain and store, the rows and revenue staged, loaded, repeated and skipped.

    Further copies of a whole row are repeated; of the others, each fact row
    takes one and the rest are skipped.  Staged copies are folded before
    anything else, so a row staged many times costs one row.
    """
    copies = staging.groupBy(*staging.columns).agg(F.count(F.lit(1)).alias("n"))
    sale, n = round_cents("total_sale"), F.col("n").cast("decimal(18,0)")
    staged = copies.groupBy("store_id").agg(
        F.sum("n").alias("staged_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum(sale * n).alias("staged_revenue"), F.sum(sale * (n - 1)).alias("repeated_revenue"))
    figures = staged.select(F.explode(F.array(*map(F.lit, GRAINS))).alias("fact_grain"), "*")
    for grain, key in GRAINS.items():
        loaded = build_star(staging, fact_key=key).fact.groupBy("store_id").agg(
            F.count(F.lit(1)).alias("loaded_rows"), F.sum("sales").alias("loaded_revenue"))
        figures = figures.unionByName(loaded.withColumn("fact_grain", F.lit(grain)), allowMissingColumns=True)
    total = figures.groupBy("fact_grain", "store_id").agg(*(
        F.coalesce(F.sum(f"{part}_{of}"), F.lit(0)).alias(f"{part}_{of}") for of in ("rows", "revenue") for part in _PARTS))
    for of in ("rows", "revenue"):
        total = total.withColumn(f"skipped_{of}", F.expr(f"staged_{of} - loaded_{of} - repeated_{of}"))
    parts = (*_PARTS, "skipped")
    return total.select("fact_grain", "store_id", *(F.col(f"{part}_rows").cast("bigint").alias(f"{part}_rows") for part in parts),
                        *(as_double(f"{part}_revenue").alias(f"{part}_revenue") for part in parts))


def run_staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_fact_reconciliation(tables.staging_backlog(spark, data_dir))


# Reference SQL (DuckDB dialect): every staged row is given its fate one by one.

STAGING_FACT_RECONCILIATION_SQL = STAR_FROM_STAGING_SQL + """
, copies AS (SELECT *, row_number() OVER (PARTITION BY order_id, order_date, product_name, product_price, product_id,
                      quantity, customer_id, customer_name, gender, supplier_id, supplier_name, store_id, store_name,
                      time_id, total_sale) AS copy FROM staging_backlog),
fates AS (
  SELECT 'order' AS fact_grain, store_id, total_sale, CASE WHEN rn_time = 1 THEN 'loaded' ELSE 'skipped' END AS fate FROM ranked
  UNION ALL SELECT 'line', store_id, total_sale, CASE WHEN rn_fact = 1 THEN 'loaded' ELSE 'skipped' END FROM ranked
  UNION ALL SELECT g, store_id, total_sale, 'repeated' FROM copies, (VALUES ('order'), ('line')) t(g) WHERE copy > 1),
sums AS (SELECT *, CAST(total_sale AS DECIMAL(18,2)) AS sale FROM fates)
SELECT fact_grain, store_id, COUNT(*) AS staged_rows, COUNT(*) FILTER (WHERE fate = 'loaded') AS loaded_rows,
       COUNT(*) FILTER (WHERE fate = 'repeated') AS repeated_rows, COUNT(*) FILTER (WHERE fate = 'skipped') AS skipped_rows,
       CAST(SUM(sale) AS DOUBLE) AS staged_revenue,
       CAST(COALESCE(SUM(sale) FILTER (WHERE fate = 'loaded'), 0) AS DOUBLE) AS loaded_revenue,
       CAST(COALESCE(SUM(sale) FILTER (WHERE fate = 'repeated'), 0) AS DOUBLE) AS repeated_revenue,
       CAST(COALESCE(SUM(sale) FILTER (WHERE fate = 'skipped'), 0) AS DOUBLE) AS skipped_revenue
FROM sums GROUP BY 1, 2
"""
