"""A stored daily sales summary per store and product, kept current load by load.

Every load of the warehouse only adds rows to the fact, so a load's share of
the summary is an aggregate of that load's rows alone.  Each load's share is
stored as a partition of its own; the summary is their sum, a few rows per
day, store and product.  Refreshing reads the fact partition of one load, never
the whole fact, and refreshing again after a retry replaces that load's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.star import load_star
from tillstar.plans.star_sql import date_sql
from tillstar.plans.warehouse_jobs import INCREMENTAL_TABLES_SQL, feed_to_star
from tillstar.session import fresh_dir
from tillstar.sources import tables
from tillstar.sources import warehouse as wh

TABLE = "sales_summary"
KEY = ("day", "store_id", "product_id")
_SCHEMA = ("day date, store_id bigint, product_id bigint, orders bigint, units bigint, revenue decimal(28,2), load_no int, "
           f"{wh.LOAD_COLUMN} string")


def refresh_sales_summary(spark: SparkSession, warehouse: str, load_id: str, load_no: int) -> None:
    """Bring the stored summary up to date after load ``load_id`` of the star.

    ``load_no`` is the place of the load in the order of loads; reports show
    the latest one that touched a day.  Sales of orders without a date form one
    group per store and product.
    """
    fact = wh.read_stored(spark, warehouse, "fact_sales")
    dates = wh.read_stored(spark, warehouse, "dim_time")
    if fact is None or dates is None:
        return
    added = fact.where(F.col(wh.LOAD_COLUMN) == load_id).select("order_id", "store_id", "product_id", "quantity", "sales")
    # The fact has one row per order and product, so rows of a group are its orders.
    share = (added.join(dates.select("order_id", F.col("order_date").alias("day")), "order_id", "left").groupBy(*KEY)
             .agg(F.count("*").alias("orders"), F.sum(F.col("quantity").cast("bigint")).alias("units"),
                  F.sum("sales").cast("decimal(28,2)").alias("revenue"))
             .withColumn("load_no", F.lit(load_no)))
    wh.write_batch(share, warehouse, TABLE, load_id)


def read_sales_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per day, store and product with sales."""
    stored = wh.read_stored(spark, warehouse, TABLE)
    shares = stored if stored is not None else spark.createDataFrame([], _SCHEMA)
    return shares.groupBy(*KEY).agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"),
                                    F.sum("revenue").cast("double").alias("revenue"), F.max("load_no").alias("last_load_no"))


def run_sales_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog and then the feed, refreshing the summary after each."""
    warehouse = fresh_dir(spark, "warehouse")
    load_star(spark, tables.staging_backlog(spark, data_dir), warehouse, load_id="backlog", summarize=False)
    refresh_sales_summary(spark, warehouse, "backlog", 1)
    feed_to_star(spark, tables.feed_lines(spark, data_dir), tables.customer_master(spark, data_dir),
                 tables.product_master(spark, data_dir), warehouse, load_id="feed")
    refresh_sales_summary(spark, warehouse, "feed", 2)
    return read_sales_summary(spark, warehouse)


# The same summary computed afresh from the whole fact (DuckDB dialect).
SALES_SUMMARY_REFRESH_SQL = INCREMENTAL_TABLES_SQL + f"""
, dates AS (
  SELECT order_id, order_date AS day FROM dim_time
  UNION ALL
  SELECT order_id, {date_sql('order_date')} FROM (
    SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, file_name, line_no) = 1) e
  WHERE NOT EXISTS (SELECT 1 FROM dim_time d WHERE d.order_id = e.order_id))
SELECT day, store_id, product_id, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(sales) AS DOUBLE) AS revenue, CAST(MAX(load_no) AS INT) AS last_load_no
FROM incremental_fact LEFT JOIN dates USING (order_id) GROUP BY ALL
"""
