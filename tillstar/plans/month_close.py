"""Close months for good: each sale is posted once, to a month that was open when it arrived.

A month closes a few days after its end.  Sales that land before then are
posted to the month in which they were made, later ones to the earliest month
still open.  So a reported month never changes, whatever lands later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.numbers import as_double
from tillstar.plans.feed import FEED_CHECK_SQL
from tillstar.plans.star import read_star
from tillstar.plans.star_sql import date_sql
from tillstar.plans.warehouse_jobs import feed_to_star
from tillstar.session import fresh_dir
from tillstar.sources import tables
from tillstar.sources import warehouse as wh

POSTINGS = "month_postings"
#: Days after a month's end for which it stays open.
DAYS_OPEN = 3


def post_load(spark: SparkSession, warehouse: str, load_id: str, days_open: int = DAYS_OPEN) -> None:
    """Post the fact rows that load ``load_id`` stored, as this load's own part of the postings.

    Rows are summed per store, posting month and sale month.  Postings of other
    loads are neither read nor written, and the same load again writes the same
    rows.  An order without a date has no sale month.
    """
    star = read_star(spark, warehouse)
    staged = wh.read_stored(spark, warehouse, "staging").where(F.col(wh.LOAD_COLUMN) == load_id)
    # The line that supplied a fact row is the first that landed for its key.
    arrivals = staged.groupBy("order_id", "product_id").agg(F.min("arrived_at").alias("arrived_at"))
    months = star.dim_time.select("order_id", F.trunc("order_date", "month").alias("sale_month"))
    first_open = F.trunc(F.col("arrived_at") - F.make_dt_interval(F.lit(days_open)), "month")
    postings = (star.fact.where(F.col(wh.LOAD_COLUMN) == load_id).select("order_id", "product_id", "store_id", "sales")
                .join(arrivals, ["order_id", "product_id"]).join(months, "order_id")
                .groupBy("store_id", F.greatest("sale_month", first_open).alias("posting_month"), "sale_month")
                .agg(F.count(F.lit(1)).alias("sales_lines"), F.sum("sales").alias("revenue")))
    wh.write_batch(postings, warehouse, POSTINGS, load_id)


def posted_months(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines and revenue per store, posting month and sale month, over all loads."""
    stored = wh.read_stored(spark, warehouse, POSTINGS)
    return stored.groupBy("store_id", "posting_month", "sale_month").agg(
        F.sum("sales_lines").alias("sales_lines"), as_double(F.sum("revenue")).alias("revenue"))


def run_month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a new warehouse, post its sales and read the postings back."""
    warehouse = fresh_dir(spark, "warehouse")
    feed_to_star(spark, tables.feed_lines(spark, data_dir), tables.customer_master(spark, data_dir),
                 tables.product_master(spark, data_dir), warehouse, load_id="feed")
    post_load(spark, warehouse, "feed")
    return posted_months(spark, warehouse)


# Reference SQL (DuckDB dialect).

MONTH_END_CLOSE_SQL = FEED_CHECK_SQL + f"""
, fact AS (SELECT order_id, product_id, arg_min(store_id, (arrived_at, file_name, line_no)) AS store_id,
                  arg_min(total_sale, (arrived_at, file_name, line_no)) AS sales, MIN(arrived_at) AS arrived_at
           FROM enriched GROUP BY 1, 2)
, dates AS (SELECT order_id, {date_sql('arg_min(order_date, (arrived_at, file_name, line_no))')} AS order_date
            FROM enriched GROUP BY 1)
, months AS (SELECT f.*, CAST(date_trunc('month', order_date) AS DATE) AS sale_month,
                    make_date(year(arrived_at), month(arrived_at), 1) AS arrival_month, day(arrived_at) <= {DAYS_OPEN} AS grace
             FROM fact f JOIN dates USING (order_id))
SELECT store_id, CASE WHEN sale_month >= arrival_month OR (grace AND sale_month = arrival_month - INTERVAL 1 MONTH) THEN sale_month
                      WHEN grace THEN CAST(arrival_month - INTERVAL 1 MONTH AS DATE) ELSE arrival_month END AS posting_month,
       sale_month, COUNT(*) AS sales_lines, CAST(SUM(sales) AS DOUBLE) AS revenue
FROM months GROUP BY ALL
"""
