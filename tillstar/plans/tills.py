"""Reports that place each order at the till and store where it was printed.

An order can have several receipts, as tills reprint them.  The earliest one
names its store, till and cashier; the others are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.numbers import as_double
from tillstar.operators.snapshot import first_by_key
from tillstar.operators.validate import check_lines
from tillstar.plans.star import Star, build_star
from tillstar.plans.star_sql import STAR_FROM_STAGING_SQL, date_sql
from tillstar.plans.warehouse_jobs import (INCREMENTAL_TABLES_SQL, STAR_INCREMENTAL_LOAD_SQL, load_backlog_and_feed,
                                           run_star_incremental_load)
from tillstar.session import fresh_dir
from tillstar.sources import tables
from tillstar.sources import warehouse as wh

_RECEIPT = ["printed_at", "store_id", "till_id", "cashier_id"]


def first_receipts(receipts: DataFrame) -> DataFrame:
    """One row per order: its earliest receipt; ties go to the smallest store, till and cashier."""
    return first_by_key(receipts, "order_id", _RECEIPT, _RECEIPT)


def till_daily_takings(fact: DataFrame, receipts: DataFrame) -> DataFrame:
    """Orders, cashiers, units and revenue per store, till and day of printing.

    Orders without a receipt form one row without store, till and day, so the
    rows add up to the whole fact.
    """
    per_order = fact.groupBy("order_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"),
                                             F.sum("sales").alias("revenue"))
    placed = per_order.join(first_receipts(receipts), "order_id", "left")
    return placed.groupBy("store_id", "till_id", F.to_date("printed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("cashier_id").alias("cashiers"),
        F.sum("units").alias("units"), as_double(F.sum("revenue")).alias("revenue"))


def store_baskets(fact: DataFrame, receipts: DataFrame) -> DataFrame:
    """The distinct products of each order that has a receipt, with the store that printed it."""
    stores = first_receipts(receipts).select("order_id", "store_id")
    return fact.select("order_id", "product_id").distinct().join(stores, "order_id")


def _lift(pair: str, baskets: str, a: str, b: str):
    return F.col(pair).cast("double") * F.col(baskets) / (F.col(a).cast("double") * F.col(b))


def store_basket_affinity(baskets: DataFrame) -> DataFrame:
    """Lift of every product pair bought together in a store, beside its lift in the whole chain.

    An order belongs to one store, so the chain's counts are sums of the
    stores' counts and the baskets are paired only once.
    """
    other = baskets.select("order_id", F.col("product_id").alias("product_b_id"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a_id").join(other, "order_id")
             .where("product_a_id < product_b_id")
             .groupBy("store_id", "product_a_id", "product_b_id").agg(F.count(F.lit(1)).alias("pair_orders")))
    items = baskets.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = baskets.groupBy("store_id").agg(F.countDistinct("order_id").alias("baskets"))

    chain_pairs = pairs.groupBy("product_a_id", "product_b_id").agg(F.sum("pair_orders").alias("chain_pair"))
    chain_items = items.groupBy("product_id").agg(F.sum("n").alias("n"))
    chain_size = sizes.agg(F.sum("baskets").alias("chain_baskets"))  # one row

    def side(counts: DataFrame, product: str, n: str) -> DataFrame:
        return counts.withColumnRenamed("product_id", product).withColumnRenamed("n", n)

    chain = (chain_pairs.join(side(chain_items, "product_a_id", "chain_a"), "product_a_id")
             .join(side(chain_items, "product_b_id", "chain_b"), "product_b_id")
             .crossJoin(F.broadcast(chain_size))
             .select("product_a_id", "product_b_id",
                     _lift("chain_pair", "chain_baskets", "chain_a", "chain_b").alias("chain_lift")))
    return (pairs.join(side(items, "product_a_id", "n_a"), ["store_id", "product_a_id"])
            .join(side(items, "product_b_id", "n_b"), ["store_id", "product_b_id"])
            .join(sizes, "store_id").join(chain, ["product_a_id", "product_b_id"])
            .select("store_id", "product_a_id", "product_b_id", "pair_orders",
                    _lift("pair_orders", "baskets", "n_a", "n_b").alias("lift"), "chain_lift"))


def interstore_settlement(star: Star, receipts: DataFrame) -> DataFrame:
    """Per month and pair of stores, what each owes the other for products paid for at the wrong one.

    A sale belongs to the store of its product but its money lies at the till
    where the order was paid.  Sales without a receipt, or paid where they
    belong, need no settlement.  Sales of an order without a date settle under
    a NULL month.
    """
    paid_at = first_receipts(receipts).select("order_id", F.col("store_id").alias("paid_at"))
    # An order has few sales, so summing them first would shuffle them once more and save little.
    owed = (star.fact.select("order_id", "store_id", "sales")
            .join(paid_at, "order_id").where("store_id <> paid_at")
            .join(star.dim_time.select("order_id", F.trunc("order_date", "month").alias("month")), "order_id", "left"))
    to_a = F.sum(F.when(F.col("store_id") < F.col("paid_at"), F.col("sales")).otherwise(0))
    to_b = F.sum(F.when(F.col("store_id") > F.col("paid_at"), F.col("sales")).otherwise(0))
    pairs = owed.groupBy("month", F.least("store_id", "paid_at").alias("store_a"),
                         F.greatest("store_id", "paid_at").alias("store_b")).agg(to_a.alias("to_a"), to_b.alias("to_b"))
    return pairs.select("month", "store_a", "store_b", as_double("to_a").alias("owed_to_a"),
                        as_double("to_b").alias("owed_to_b"), as_double(F.col("to_a") - F.col("to_b")).alias("net_to_a"))


def receipts_without_sales(fact: DataFrame, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that a till has printed but the fact lacks, and how far their feed lines got.

    ``unmatched``: a line was valid, but its customer or product is in no
    master.  ``rejected``: all lines were invalid.  ``missing``: no line
    landed.  Receipts that tills print for tests look the same as lost sales.
    """
    lost = first_receipts(receipts).join(fact.select("order_id"), "order_id", "left_anti")
    landed = check_lines(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("feed_lines"), F.count_if(F.col("reason").isNull()).alias("valid_lines"))
    status = (F.when(F.col("valid_lines") > 0, "unmatched").when(F.col("feed_lines") > 0, "rejected").otherwise("missing"))
    return lost.join(landed, "order_id", "left").select(
        "order_id", "store_id", "till_id", "printed_at",
        F.coalesce("feed_lines", F.lit(0).cast("bigint")).alias("feed_lines"), status.alias("status"))


def run_till_daily_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takings of every till over the star after the backlog and the feed are loaded."""
    return till_daily_takings(run_star_incremental_load(spark, data_dir),
                              tables.read_table(spark, data_dir, "till_receipts"))


def run_interstore_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement between stores over the star after the backlog and the feed are loaded."""
    return interstore_settlement(load_backlog_and_feed(spark, data_dir), tables.read_table(spark, data_dir, "till_receipts"))


def run_receipts_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose sales are in neither the backlog nor the feed's loaded lines."""
    return receipts_without_sales(load_backlog_and_feed(spark, data_dir).fact,
                                  tables.read_table(spark, data_dir, "till_receipts"), tables.feed_lines(spark, data_dir))


def run_store_basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair affinity per store; the baskets are written once, as three counts read them."""
    baskets = store_baskets(build_star(tables.staging_backlog(spark, data_dir)).fact,
                            tables.read_table(spark, data_dir, "till_receipts"))
    path = wh.replace_table(baskets, fresh_dir(spark, "baskets"), "store_baskets")
    return store_basket_affinity(spark.read.parquet(path))


# Reference SQL (DuckDB dialect).

_RECEIPTS_SQL = """receipts AS (
  SELECT order_id, store_id, till_id, cashier_id, printed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY printed_at, store_id, till_id,
                                 cashier_id NULLS FIRST) AS rn
    FROM till_receipts) WHERE rn = 1)
"""

TILL_DAILY_TAKINGS_SQL = f"""
WITH {_RECEIPTS_SQL}, loaded AS ({STAR_INCREMENTAL_LOAD_SQL})
SELECT r.store_id, r.till_id, CAST(r.printed_at AS DATE) AS day, COUNT(DISTINCT l.order_id) AS orders,
       COUNT(DISTINCT r.cashier_id) AS cashiers, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.sales) AS DOUBLE) AS revenue
FROM loaded l LEFT JOIN receipts r USING (order_id)
GROUP BY 1, 2, 3
"""

INTERSTORE_SETTLEMENT_SQL = INCREMENTAL_TABLES_SQL + f"""
, {_RECEIPTS_SQL}
, feed_dates AS (SELECT order_id, {date_sql('arg_min(order_date, (arrived_at, file_name, line_no))')} AS order_date
                 FROM enriched GROUP BY order_id)
, owed AS (
  SELECT CAST(date_trunc('month', CASE WHEN t.order_id IS NULL THEN d.order_date ELSE t.order_date END) AS DATE) AS month,
         f.store_id AS owner, r.store_id AS payer, f.sales
  FROM incremental_fact f JOIN receipts r USING (order_id)
  LEFT JOIN dim_time t USING (order_id) LEFT JOIN feed_dates d USING (order_id)
  WHERE f.store_id <> r.store_id)
SELECT month, least(owner, payer) AS store_a, greatest(owner, payer) AS store_b,
       CAST(COALESCE(SUM(sales) FILTER (WHERE owner < payer), 0) AS DOUBLE) AS owed_to_a,
       CAST(COALESCE(SUM(sales) FILTER (WHERE owner > payer), 0) AS DOUBLE) AS owed_to_b,
       CAST(SUM(CASE WHEN owner < payer THEN sales ELSE -sales END) AS DOUBLE) AS net_to_a
FROM owed GROUP BY 1, 2, 3
"""

RECEIPTS_WITHOUT_SALES_SQL = INCREMENTAL_TABLES_SQL + f"""
, {_RECEIPTS_SQL}
SELECT r.order_id, r.store_id, r.till_id, r.printed_at, COUNT(c.line_no) AS feed_lines,
       CASE WHEN COUNT(c.line_no) = 0 THEN 'missing' WHEN bool_or(c.reason IS NULL) THEN 'unmatched'
            ELSE 'rejected' END AS status
FROM receipts r LEFT JOIN checked c ON c.oid = r.order_id
WHERE r.order_id NOT IN (SELECT order_id FROM incremental_fact)
GROUP BY ALL
"""

STORE_BASKET_AFFINITY_SQL = STAR_FROM_STAGING_SQL + f"""
, {_RECEIPTS_SQL}
, bk AS (SELECT DISTINCT r.store_id, f.order_id, f.product_id FROM fact_sales f JOIN receipts r USING (order_id)),
pairs AS (SELECT a.store_id, a.product_id AS pa, b.product_id AS pb, COUNT(*) AS n
          FROM bk a JOIN bk b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2, 3)
SELECT p.store_id, p.pa AS product_a_id, p.pb AS product_b_id, p.n AS pair_orders,
       p.n * (SELECT COUNT(DISTINCT order_id) FROM bk WHERE store_id = p.store_id)
         / ((SELECT COUNT(*) FROM bk WHERE store_id = p.store_id AND product_id = p.pa)
            * (SELECT COUNT(*) FROM bk WHERE store_id = p.store_id AND product_id = p.pb)) AS lift,
       (SELECT SUM(n) FROM pairs q WHERE q.pa = p.pa AND q.pb = p.pb) * (SELECT COUNT(DISTINCT order_id) FROM bk)
         / ((SELECT COUNT(*) FROM bk WHERE product_id = p.pa)
            * (SELECT COUNT(*) FROM bk WHERE product_id = p.pb)) AS chain_lift
FROM pairs p
"""
