"""Warehouse jobs: star loads, integrity checks, report runs and the batch pipeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import reports as rp
from tillstar.plans.feed import FEED_CHECK_SQL, stage_feed
from tillstar.plans.star import (FACT_BY_LINE, FACT_BY_ORDER, TABLE_ORDER, Star, build_star,
                                 load_star, load_table, read_star)
from tillstar.plans.star_sql import STAR_FROM_STAGING_SQL
from tillstar.schemas import NAME_LIMIT, STAR_TABLES
from tillstar.session import fresh_dir
from tillstar.sources import tables
from tillstar.sources import warehouse as wh

# Feed lines are loaded in landing order: first landed, first stored.
LANDING_ORDER = ("arrived_at", "file_name", "line_no")


def _staging_star(spark: SparkSession, data_dir: str) -> Star:
    return build_star(tables.staging_backlog(spark, data_dir))


# --- star integrity -------------------------------------------------------

def _violations(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn one row of rule counts into (table_name, rule, violations) rows."""
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(f"'{table}' AS table_name",
                             f"stack({len(rules)}, {stack}) AS (rule, violations)")


def integrity_report(star: Star) -> DataFrame:
    """Declared rules of the warehouse checked on stored rows; nothing is altered.

    One row per (table, rule), always present, with the number of violating rows.
    """
    parts = []
    keys = {name: list(STAR_TABLES[name][0]) for name in STAR_TABLES}
    keys["fact_sales"] = ["order_id", "product_id"]
    name_cols = {"dim_product": "product_name", "dim_customer": "customer_name",
                 "dim_supplier": "supplier_name", "dim_store": "store_name"}
    for table in TABLE_ORDER:
        df = star.table(table)
        dup = (df.groupBy(*keys[table]).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                    .cast("bigint").alias("duplicate_key")))
        parts.append(_violations(table, dup, ["duplicate_key"]))
        if table in name_cols:
            col = F.col(name_cols[table])
            rules = {"empty_name": col == "", "name_too_long": F.char_length(col) > NAME_LIMIT}
            if table == "dim_customer":
                rules["empty_gender"] = F.col("gender") == ""
            counts = df.agg(*[F.count_if(cond).cast("bigint").alias(r) for r, cond in rules.items()])
            parts.append(_violations(table, counts, list(rules)))
    fact = star.fact
    orphan = {}
    for dim, key in (("dim_customer", "customer_id"), ("dim_product", "product_id"),
                     ("dim_store", "store_id"), ("dim_supplier", "supplier_id")):
        missing = fact.select(key).join(star.table(dim).select(key), key, "left_anti")
        orphan[f"orphan_{key.split('_')[0]}"] = missing.agg(F.count(F.lit(1)).alias("n"))
    for rule, counts in orphan.items():
        parts.append(_violations("fact_sales", counts.withColumnRenamed("n", rule), [rule]))
    return reduce(DataFrame.unionByName, parts)


# --- jobs over staging_backlog -------------------------------------------

def run_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into a new warehouse; the summary counts rows loaded and skipped per table."""
    warehouse = fresh_dir(spark, "warehouse")
    return load_star(spark, tables.staging_backlog(spark, data_dir), warehouse, load_id="backlog")


def _loaded(spark: SparkSession, data_dir: str, name: str, fact_key=FACT_BY_LINE) -> DataFrame:
    """Load one table of the star from staging and read back what was stored."""
    return load_table(spark, tables.staging_backlog(spark, data_dir), fresh_dir(spark, "warehouse"), name, "backlog",
                      fact_key=fact_key)


def run_dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "dim_product")


def run_dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "dim_customer")


def run_dim_supplier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "dim_supplier")


def run_dim_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "dim_store")


def run_dim_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "dim_time")


def run_fact_sales_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact at one row per order: later lines of an order are skipped."""
    fact = _loaded(spark, data_dir, "fact_sales", FACT_BY_ORDER)
    return fact.select("order_id", "customer_id", "product_id", "store_id", "supplier_id",
                       "sales", "quantity")


def run_fact_sales_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "fact_sales")


def run_star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star from staging, then check the stored tables against the declared rules."""
    warehouse = fresh_dir(spark, "warehouse")
    load_star(spark, tables.staging_backlog(spark, data_dir), warehouse, load_id="backlog", summarize=False)
    return integrity_report(read_star(spark, warehouse))


def run_top_products_by_daytype(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_products_by_daytype(_staging_star(spark, data_dir))


def run_store_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.store_quarterly_growth(_staging_star(spark, data_dir))


def run_supplier_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.supplier_contribution(_staging_star(spark, data_dir))


def run_seasonal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.seasonal_sales(_staging_star(spark, data_dir))


def run_monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.monthly_volatility(_staging_star(spark, data_dir))


def run_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.product_affinity(_staging_star(spark, data_dir))


def run_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.revenue_rollup(_staging_star(spark, data_dir))


def run_half_year_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.half_year_performance(_staging_star(spark, data_dir))


def run_half_year_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.half_year_performance(_staging_star(spark, data_dir), quantity_from="product")


def run_daily_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_sales_spikes(_staging_star(spark, data_dir))


def run_store_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star, create the quarterly view over the stored tables and read it back sorted."""
    warehouse = fresh_dir(spark, "warehouse")
    load_star(spark, tables.staging_backlog(spark, data_dir), warehouse, load_id="backlog", summarize=False)
    return rp.create_store_quarterly_view(spark, warehouse)


def export_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute every report over the stored star and write each to its own table.

    Each table is replaced, so a rerun gives the same tables; the quarterly
    report is also a view over the star.  Returns each report's row count.
    """
    star = read_star(spark, warehouse)
    counts = []
    for name, df in rp.all_reports(star).items():
        if name == "store_quarterly_sales":
            df = rp.create_store_quarterly_view(spark, warehouse)
        path = wh.replace_table(df, f"{warehouse}/reports", name)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def run_report_suite_export(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the star from staging if ``warehouse`` (a new one by default) has none, then write all ten reports."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    if wh.read_stored(spark, warehouse, "fact_sales") is None:
        load_star(spark, tables.staging_backlog(spark, data_dir), warehouse, load_id="backlog", summarize=False)
    return export_reports(spark, warehouse)


# --- the batch pipeline over landed feed lines ------------------------------

def feed_to_star(spark: SparkSession, lines: DataFrame, customer_master: DataFrame,
                 product_master: DataFrame, warehouse: str, load_id: str) -> Star:
    """Validate, enrich, stage and load one batch of landed lines into the warehouse.

    Master snapshots are written once and read back for the whole run;
    rejected and unmatched lines go to quarantine tables; staging and the star
    are insert-if-absent, so a rerun over the same files adds nothing.
    """
    stored = stage_feed(spark, lines, customer_master, product_master, warehouse, load_id)
    load_star(spark, stored, warehouse, load_id=load_id, order_by=LANDING_ORDER,
              summarize=False)
    return read_star(spark, warehouse)


def run_feed_to_star_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = fresh_dir(spark, "warehouse")
    star = feed_to_star(spark, tables.feed_lines(spark, data_dir), tables.customer_master(spark, data_dir),
                        tables.product_master(spark, data_dir), warehouse, load_id="feed")
    return star.fact.select("order_id", "product_id", "customer_id", "store_id", "supplier_id",
                            "sales", "quantity")


def load_backlog_and_feed(spark: SparkSession, data_dir: str) -> Star:
    """One stored star that holds the backlog and then the newly enriched feed."""
    warehouse = fresh_dir(spark, "warehouse")
    load_star(spark, tables.staging_backlog(spark, data_dir), warehouse, load_id="backlog", summarize=False)
    return feed_to_star(spark, tables.feed_lines(spark, data_dir), tables.customer_master(spark, data_dir),
                        tables.product_master(spark, data_dir), warehouse, load_id="feed")


def run_star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog (load 1), then the newly enriched feed (load 2), into one star."""
    fact = load_backlog_and_feed(spark, data_dir).fact
    return fact.select("order_id", "product_id", "customer_id", "store_id", "supplier_id", "sales",
                       "quantity", F.when(F.col(wh.LOAD_COLUMN) == "backlog", 1).otherwise(2).alias("load_no"))



# Reference SQL (DuckDB dialect) for the loads from staging and from the feed.

DIM_PRODUCT_LOAD_SQL = STAR_FROM_STAGING_SQL + "SELECT * FROM dim_product"
DIM_CUSTOMER_LOAD_SQL = STAR_FROM_STAGING_SQL + "SELECT * FROM dim_customer"
DIM_SUPPLIER_LOAD_SQL = STAR_FROM_STAGING_SQL + "SELECT * FROM dim_supplier"
DIM_STORE_LOAD_SQL = STAR_FROM_STAGING_SQL + "SELECT * FROM dim_store"
DIM_TIME_LOAD_SQL = STAR_FROM_STAGING_SQL + "SELECT * FROM dim_time"
FACT_SALES_BY_LINE_SQL = STAR_FROM_STAGING_SQL + "SELECT * FROM fact_sales"
FACT_SALES_BY_ORDER_SQL = STAR_FROM_STAGING_SQL + """
SELECT order_id, customer_id, product_id, store_id, supplier_id,
       CAST(total_sale AS DECIMAL(18,2)) AS sales, quantity
FROM ranked WHERE rn_time = 1
"""

FEED_TO_STAR_BATCH_SQL = FEED_CHECK_SQL + """
SELECT order_id, product_id, customer_id, store_id, supplier_id, total_sale AS sales, quantity
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                                   ORDER BY arrived_at, file_name, line_no) AS rn
      FROM enriched) WHERE rn = 1
"""

# The fact after the backlog and then the feed were loaded, as ``incremental_fact``.
INCREMENTAL_TABLES_SQL = FEED_CHECK_SQL + STAR_FROM_STAGING_SQL.replace("WITH stg AS", ", stg AS", 1) + """
, feed_fact AS (
  SELECT order_id, product_id, customer_id, store_id, supplier_id, total_sale AS sales, quantity
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                                     ORDER BY arrived_at, file_name, line_no) AS rn
        FROM enriched) WHERE rn = 1)
, incremental_fact AS (
  SELECT *, 1 AS load_no FROM fact_sales
  UNION ALL
  SELECT f.*, 2 AS load_no FROM feed_fact f
  WHERE NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.order_id = f.order_id AND s.product_id = f.product_id))
"""
STAR_INCREMENTAL_LOAD_SQL = INCREMENTAL_TABLES_SQL + "SELECT * FROM incremental_fact"

STAR_LOAD_SQL = STAR_FROM_STAGING_SQL + """
, loaded AS (
  SELECT 'dim_product' AS table_name, (SELECT COUNT(*) FROM dim_product) AS n,
         (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name, product_price, quantity
                                FROM staging_backlog)) AS candidates
  UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM dim_customer),
         (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, customer_name, gender FROM staging_backlog))
  UNION ALL SELECT 'dim_supplier', (SELECT COUNT(*) FROM dim_supplier),
         (SELECT COUNT(*) FROM (SELECT DISTINCT supplier_id, supplier_name FROM staging_backlog))
  UNION ALL SELECT 'dim_store', (SELECT COUNT(*) FROM dim_store),
         (SELECT COUNT(*) FROM (SELECT DISTINCT store_id, store_name FROM staging_backlog))
  UNION ALL SELECT 'dim_time', (SELECT COUNT(*) FROM dim_time),
         (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, time_id, order_date FROM staging_backlog))
  UNION ALL SELECT 'fact_sales', (SELECT COUNT(*) FROM fact_sales),
         (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, product_id, customer_id, store_id, supplier_id,
                                       total_sale, quantity FROM staging_backlog)))
SELECT table_name, CAST(n AS BIGINT) AS rows_loaded, CAST(GREATEST(candidates - n, 0) AS BIGINT) AS rows_skipped
FROM loaded
"""


def _dup_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, CAST(COALESCE((SELECT SUM(c) FROM "
            f"(SELECT COUNT(*) AS c FROM {table} GROUP BY {key} HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violations")


def _count_sql(table: str, rule: str, where: str) -> str:
    return f"SELECT '{table}', '{rule}', CAST((SELECT COUNT(*) FROM {table} WHERE {where}) AS BIGINT)"


def _orphan_sql(dim: str, key: str) -> str:
    rule = f"orphan_{key.split('_')[0]}"
    return (f"SELECT 'fact_sales', '{rule}', CAST((SELECT COUNT(*) FROM fact_sales f WHERE NOT EXISTS "
            f"(SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})) AS BIGINT)")


STAR_INTEGRITY_CHECK_SQL = STAR_FROM_STAGING_SQL + "\n" + "\nUNION ALL ".join([
    _dup_sql("dim_product", "product_id"),
    _count_sql("dim_product", "empty_name", "product_name = ''"),
    _count_sql("dim_product", "name_too_long", f"length(product_name) > {NAME_LIMIT}"),
    _dup_sql("dim_customer", "customer_id"),
    _count_sql("dim_customer", "empty_name", "customer_name = ''"),
    _count_sql("dim_customer", "name_too_long", f"length(customer_name) > {NAME_LIMIT}"),
    _count_sql("dim_customer", "empty_gender", "gender = ''"),
    _dup_sql("dim_supplier", "supplier_id"),
    _count_sql("dim_supplier", "empty_name", "supplier_name = ''"),
    _count_sql("dim_supplier", "name_too_long", f"length(supplier_name) > {NAME_LIMIT}"),
    _dup_sql("dim_store", "store_id"),
    _count_sql("dim_store", "empty_name", "store_name = ''"),
    _count_sql("dim_store", "name_too_long", f"length(store_name) > {NAME_LIMIT}"),
    _dup_sql("dim_time", "order_id"),
    _dup_sql("fact_sales", "order_id, product_id"),
    _orphan_sql("dim_customer", "customer_id"),
    _orphan_sql("dim_product", "product_id"),
    _orphan_sql("dim_store", "store_id"),
    _orphan_sql("dim_supplier", "supplier_id"),
]) + "\n"


def _report_count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report_name, CAST((SELECT COUNT(*) FROM ({sql})) AS BIGINT) AS row_count"


REPORT_SUITE_EXPORT_SQL = "\nUNION ALL\n".join([
    _report_count_sql("top_products_by_daytype", rp.TOP_PRODUCTS_BY_DAYTYPE_SQL),
    _report_count_sql("store_quarterly_growth", rp.STORE_QUARTERLY_GROWTH_SQL),
    _report_count_sql("supplier_contribution", rp.SUPPLIER_CONTRIBUTION_SQL),
    _report_count_sql("seasonal_sales", rp.SEASONAL_SALES_SQL),
    _report_count_sql("monthly_volatility", rp.MONTHLY_VOLATILITY_SQL),
    _report_count_sql("product_affinity", rp.PRODUCT_AFFINITY_SQL),
    _report_count_sql("revenue_rollup", rp.REVENUE_ROLLUP_SQL),
    _report_count_sql("half_year_performance", rp.HALF_YEAR_PERFORMANCE_SQL),
    _report_count_sql("daily_sales_spikes", rp.DAILY_SALES_SPIKES_SQL),
    _report_count_sql("store_quarterly_sales", rp.STORE_QUARTERLY_SALES_SQL),
])
