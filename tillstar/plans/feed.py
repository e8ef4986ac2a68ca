"""Feed jobs: validation, master snapshots, enrichment and feed audits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_columns, parse_order_date
from tillstar.operators.enrich import enriched_rows, match_masters, match_snapshots, unmatched_rows
from tillstar.operators.snapshot import customer_snapshot, product_snapshot
from tillstar.operators.validate import check_lines, fail_on_reject, rejected_lines, valid_lines
from tillstar.schemas import FEED_FIELDS
from tillstar.session import fresh_dir
from tillstar.sources import tables
from tillstar.sources import warehouse as wh

LINE_KEY = ["file_name", "line_no"]


def enrich_feed(lines: DataFrame, customer_master: DataFrame, product_master: DataFrame,
                keep_arrival: bool = False,
                snapshots_ready: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(staging rows, unmatched lines, rejected lines) of landed feed lines.

    The masters are raw extracts unless ``snapshots_ready`` says they are
    already one-row-per-key snapshots in our column names.
    """
    checked = check_lines(lines)
    customers = customer_master if snapshots_ready else customer_snapshot(customer_master)
    products = product_master if snapshots_ready else product_snapshot(product_master)
    matched = match_masters(valid_lines(checked, keep_arrival=keep_arrival), customers, products)
    extra = ("arrived_at",) if keep_arrival else ()
    return enriched_rows(matched, extra), unmatched_rows(matched), rejected_lines(checked)


def ingest_feed(spark: SparkSession, lines: DataFrame, warehouse: str, load_id: str,
                strict: bool = False) -> DataFrame:
    """Store valid lines, typed, in ``sale_lines`` (returned) and the others in ``quarantine_rejects``.

    With ``strict`` the first invalid line fails the load and nothing is stored.
    """
    checked = check_lines(lines)
    valid = valid_lines(fail_on_reject(checked) if strict else checked)
    stored = wh.insert_if_absent(spark, warehouse, "sale_lines", valid, LINE_KEY, load_id)
    quarantine_rejects(spark, lines, warehouse, load_id)
    return stored


def quarantine_rejects(spark: SparkSession, lines: DataFrame, warehouse: str, load_id: str) -> DataFrame:
    """Store the lines that fail validation, with the reason, and return them."""
    return wh.insert_if_absent(spark, warehouse, "quarantine_rejects", rejected_lines(check_lines(lines)), LINE_KEY, load_id)


def store_snapshot(spark: SparkSession, snapshot: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Write one snapshot of a master and read it back, so that a whole run sees the same rows."""
    return spark.read.schema(snapshot.schema).parquet(wh.replace_table(snapshot, f"{warehouse}/snapshots", name))


def stage_feed(spark: SparkSession, lines: DataFrame, customer_master: DataFrame, product_master: DataFrame,
               warehouse: str, load_id: str) -> DataFrame:
    """Append enriched sales to ``staging`` and return what this load stored there.

    Lines that match no master go to ``quarantine_unmatched``, invalid ones to
    ``quarantine_rejects``.  Lines that another load stored are not stored again.
    """
    customers = store_snapshot(spark, customer_snapshot(customer_master), warehouse, f"customers_{load_id}")
    products = store_snapshot(spark, product_snapshot(product_master), warehouse, f"products_{load_id}")
    # Each output reads only the columns it needs; kept in memory, the matched lines of a large
    # feed would fill it, and the joins of a kept table are not split at hot keys.
    checked = check_lines(lines)
    matched = match_snapshots(valid_lines(checked, keep_arrival=True), customers, products)
    outputs = {"quarantine_rejects": rejected_lines(checked),
               "quarantine_unmatched": unmatched_rows(matched),
               "staging": enriched_rows(matched, ("arrived_at",))}
    # Three independent commits, submitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        stored = list(pool.map(lambda item: wh.insert_if_absent(spark, warehouse, item[0], item[1], LINE_KEY, load_id),
                               outputs.items()))
    return stored[-1]


def file_audit(lines: DataFrame, customer_master: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per landed file: line counts by outcome and the span of parsed order dates of valid lines."""
    checked = check_lines(lines)
    valid = valid_lines(checked)
    matched = match_masters(valid, customer_snapshot(customer_master), product_snapshot(product_master))
    # Every data line once, with its outcome; invalid lines carry no master match.
    outcome = (matched.select(
        "file_name", "order_date",
        F.lit(True).alias("valid"),
        (F.col("_has_customer") & F.col("_has_product")).alias("enriched"))
        .unionByName(checked.filter(F.col("reason").isNotNull()).select(
            "file_name", "order_date", F.lit(False).alias("valid"), F.lit(False).alias("enriched"))))
    date = F.when(F.col("valid"), parse_order_date("order_date"))
    per_file = outcome.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("rejected_lines"),
        F.count_if(F.col("enriched")).alias("enriched_lines"),
        F.count_if(F.col("valid") & ~F.col("enriched")).alias("unmatched_lines"),
        F.min(date).alias("min_order_date"),
        F.max(date).alias("max_order_date"))
    files = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"),
                                           F.count(F.lit(1)).alias("lines"))
    zero = F.lit(0).cast("bigint")
    return files.join(per_file, "file_name", "left").select(
        "file_name", "arrived_at", "lines",
        *[F.coalesce(c, zero).alias(c) for c in ("data_lines", "valid_lines", "rejected_lines",
                                                   "enriched_lines", "unmatched_lines")],
        "min_order_date", "max_order_date")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Six-field values delivered on two or more data lines, in one file or across files.

    Nearly all lines come once.  They are sorted out by a hash first, so that
    no task has to hold their texts.
    """
    data = lines.filter(F.col("line_no") > 1).withColumn("line_hash", F.xxhash64(*FEED_FIELDS))
    again = data.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line_hash")
    return (data.join(again, "line_hash", "left_semi")
            .groupBy(*FEED_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("file_name").alias("files"),
                 F.min("arrived_at").alias("first_arrived_at"),
                 F.max("arrived_at").alias("last_arrived_at"))
            .filter(F.col("copies") >= 2))


def order_conflicts(lines: DataFrame) -> DataFrame:
    """Order numbers whose valid lines disagree on customer or parsed order date.

    Few orders do.  The least and greatest values tell which, so that distinct
    values are gathered for those alone.
    """
    valid = valid_lines(check_lines(lines)).select("order_id", "customer_id", parse_order_date("order_date").alias("order_date"))
    spans = valid.groupBy("order_id").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max)
                                            for c in ("customer_id", "order_date")])
    clashing = spans.where("min_customer_id < max_customer_id or min_order_date < max_order_date").select("order_id")
    return valid.join(clashing, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_date").alias("dates"))


def calendar_attributes(lines: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct order-date text on data lines."""
    texts = (lines.filter((F.col("line_no") > 1) & F.col("order_date").isNotNull())
             .select(F.col("order_date").alias("order_date_text")).distinct())
    dated = texts.withColumn("order_date", parse_order_date("order_date_text"))
    return dated.select("order_date_text", "order_date", *calendar_columns("order_date"))


def late_rows(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """Valid lines that landed ``min_days`` or more days after their order date."""
    valid = valid_lines(check_lines(lines), keep_arrival=True)
    dated = valid.select("file_name", "line_no", "order_id",
                         parse_order_date("order_date").alias("order_date"), "arrived_at")
    lateness = F.datediff(F.to_date("arrived_at"), F.col("order_date"))
    return (dated.filter(F.col("order_date").isNotNull())
            .withColumn("lateness_days", lateness.cast("int"))
            .filter(F.col("lateness_days") >= min_days))


# Jobs over a data folder holding txn_feed, customer_master and product_master.

def run_feed_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's lines, valid and rejected, and read the valid ones back."""
    return ingest_feed(spark, tables.feed_lines(spark, data_dir), fresh_dir(spark, "warehouse"), load_id="feed")


def run_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's invalid lines in quarantine and read them back."""
    return quarantine_rejects(spark, tables.feed_lines(spark, data_dir), fresh_dir(spark, "warehouse"), load_id="feed")


def run_customer_master_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_snapshot(spark, customer_snapshot(tables.customer_master(spark, data_dir)),
                          fresh_dir(spark, "warehouse"), "customers")


def run_product_master_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_snapshot(spark, product_snapshot(tables.product_master(spark, data_dir)),
                          fresh_dir(spark, "warehouse"), "products")


def _feed_inputs(spark: SparkSession, data_dir: str):
    return (tables.feed_lines(spark, data_dir), tables.customer_master(spark, data_dir),
            tables.product_master(spark, data_dir))


def run_enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's enriched sales to staging and read them back."""
    return stage_feed(spark, *_feed_inputs(spark, data_dir), fresh_dir(spark, "warehouse"), "feed").drop("arrived_at")


def run_unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_feed(*_feed_inputs(spark, data_dir))[1]


def run_feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_audit(*_feed_inputs(spark, data_dir))


def run_feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_lines(tables.feed_lines(spark, data_dir))


def run_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_conflicts(tables.feed_lines(spark, data_dir))


def run_calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_attributes(tables.feed_lines(spark, data_dir))


def run_late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows(tables.feed_lines(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the feed jobs return.

def _int_sql(col: str, type_name: str) -> str:
    t = f"trim({col}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {type_name}) END"


def _date_sql(col: str) -> str:
    from tillstar.plans.star_sql import date_sql
    return date_sql(col)


FEED_CHECK_SQL = f"""
WITH data_lines AS (SELECT * FROM txn_feed WHERE line_no > 1),
typed AS (
  SELECT *, {_int_sql('order_id', 'BIGINT')} AS oid, {_int_sql('product_id', 'BIGINT')} AS pid,
         {_int_sql('quantity', 'INTEGER')} AS qty, {_int_sql('customer_id', 'BIGINT')} AS cid
  FROM data_lines),
checked AS (
  SELECT *, CASE
      WHEN order_id IS NULL OR order_date IS NULL OR product_id IS NULL OR quantity IS NULL
           OR customer_id IS NULL OR time_id IS NULL THEN 'short_row'
      WHEN oid IS NULL THEN 'bad_order_id'
      WHEN pid IS NULL THEN 'bad_product_id'
      WHEN qty IS NULL THEN 'bad_quantity'
      WHEN cid IS NULL THEN 'bad_customer_id' END AS reason
  FROM typed),
valid AS (
  SELECT file_name, line_no, oid AS order_id, order_date, pid AS product_id, qty AS quantity,
         cid AS customer_id, time_id, arrived_at
  FROM checked WHERE reason IS NULL),
customers AS (
  SELECT customer_id, customer_name, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC,
             customer_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
    FROM customer_master WHERE customer_id IS NOT NULL) WHERE rn = 1),
products AS (
  SELECT productID AS product_id, productName AS product_name,
         CAST(COALESCE(productPrice, 0) AS DECIMAL(12,2)) AS product_price,
         COALESCE(supplierID, 0) AS supplier_id, supplierName AS supplier_name,
         COALESCE(storeID, 0) AS store_id, storeName AS store_name FROM (
    SELECT *, row_number() OVER (PARTITION BY productID ORDER BY extracted_at DESC,
             productPrice DESC NULLS LAST, productName DESC NULLS LAST, supplierID DESC NULLS LAST,
             supplierName DESC NULLS LAST, storeID DESC NULLS LAST, storeName DESC NULLS LAST) AS rn
    FROM product_master WHERE productID IS NOT NULL) WHERE rn = 1),
enriched AS (
  SELECT v.file_name, v.line_no, v.order_id, v.order_date, p.product_name, p.product_price,
         v.product_id, v.quantity, v.customer_id, c.customer_name, c.gender, p.supplier_id,
         p.supplier_name, p.store_id, p.store_name, v.time_id,
         CAST(v.quantity * p.product_price AS DECIMAL(18,2)) AS total_sale, v.arrived_at
  FROM valid v JOIN customers c USING (customer_id) JOIN products p USING (product_id)),
unmatched AS (
  SELECT v.file_name, v.line_no, v.order_id, v.customer_id, v.product_id,
         CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'unknown_both'
              WHEN c.customer_id IS NULL THEN 'unknown_customer' ELSE 'unknown_product' END AS reason
  FROM valid v LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)
  WHERE c.customer_id IS NULL OR p.product_id IS NULL)
"""

FEED_CSV_INGEST_SQL = FEED_CHECK_SQL + """
SELECT file_name, line_no, order_id, order_date, product_id, quantity, customer_id, time_id FROM valid
"""

FEED_REJECTS_SQL = FEED_CHECK_SQL + """
SELECT file_name, line_no, order_id AS raw_order_id, reason FROM checked WHERE reason IS NOT NULL
"""

CUSTOMER_MASTER_SNAPSHOT_SQL = FEED_CHECK_SQL + "SELECT * FROM customers"
PRODUCT_MASTER_SNAPSHOT_SQL = FEED_CHECK_SQL + "SELECT * FROM products"
ENRICH_SALES_SQL = FEED_CHECK_SQL + "SELECT * EXCLUDE (arrived_at) FROM enriched"
UNMATCHED_SALES_SQL = FEED_CHECK_SQL + "SELECT * FROM unmatched"

FEED_FILE_AUDIT_SQL = FEED_CHECK_SQL + f"""
, per_line AS (
  SELECT c.file_name, c.reason IS NULL AS is_valid,
         e.line_no IS NOT NULL AS is_enriched, u.line_no IS NOT NULL AS is_unmatched,
         CASE WHEN c.reason IS NULL THEN {_date_sql('c.order_date')} END AS d
  FROM checked c
  LEFT JOIN enriched e ON e.file_name = c.file_name AND e.line_no = c.line_no
  LEFT JOIN unmatched u ON u.file_name = c.file_name AND u.line_no = c.line_no),
per_file AS (
  SELECT file_name, COUNT(*) AS data_lines, COUNT(*) FILTER (WHERE is_valid) AS valid_lines,
         COUNT(*) FILTER (WHERE NOT is_valid) AS rejected_lines,
         COUNT(*) FILTER (WHERE is_enriched) AS enriched_lines,
         COUNT(*) FILTER (WHERE is_unmatched) AS unmatched_lines, MIN(d) AS min_order_date,
         MAX(d) AS max_order_date
  FROM per_line GROUP BY 1),
files AS (SELECT file_name, MAX(arrived_at) AS arrived_at, COUNT(*) AS lines FROM txn_feed GROUP BY 1)
SELECT f.file_name, f.arrived_at, f.lines, COALESCE(p.data_lines, 0) AS data_lines,
       COALESCE(p.valid_lines, 0) AS valid_lines, COALESCE(p.rejected_lines, 0) AS rejected_lines,
       COALESCE(p.enriched_lines, 0) AS enriched_lines, COALESCE(p.unmatched_lines, 0) AS unmatched_lines,
       p.min_order_date, p.max_order_date
FROM files f LEFT JOIN per_file p USING (file_name)
"""

FEED_DUPLICATE_LINES_SQL = """
SELECT order_id, order_date, product_id, quantity, customer_id, time_id, COUNT(*) AS copies,
       COUNT(DISTINCT file_name) AS files, MIN(arrived_at) AS first_arrived_at,
       MAX(arrived_at) AS last_arrived_at
FROM txn_feed WHERE line_no > 1
GROUP BY ALL HAVING COUNT(*) >= 2
"""

ORDER_CONFLICTS_SQL = FEED_CHECK_SQL + f"""
SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT {_date_sql('order_date')}) AS dates
FROM valid GROUP BY 1
HAVING COUNT(DISTINCT customer_id) > 1 OR COUNT(DISTINCT {_date_sql('order_date')}) > 1
"""

CALENDAR_ATTRIBUTES_SQL = f"""
WITH texts AS (SELECT DISTINCT order_date AS order_date_text FROM txn_feed
               WHERE line_no > 1 AND order_date IS NOT NULL),
dated AS (SELECT order_date_text, {_date_sql('order_date_text')} AS order_date FROM texts)
SELECT order_date_text, order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(month(order_date) AS INTEGER) AS month,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       dayofweek(order_date) IN (0, 6) AS is_weekend,
       CASE WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(order_date) IN (6, 7, 8) THEN 'Summer'
            WHEN month(order_date) IN (9, 10, 11) THEN 'Fall'
            WHEN month(order_date) IN (12, 1, 2) THEN 'Winter' END AS season,
       CAST(CASE WHEN month(order_date) <= 6 THEN 1 WHEN month(order_date) > 6 THEN 2 END AS INTEGER) AS half
FROM dated
"""

LATE_FEED_ROWS_SQL = FEED_CHECK_SQL + f"""
, dated AS (SELECT file_name, line_no, order_id, {_date_sql('order_date')} AS order_date, arrived_at
            FROM valid)
SELECT *, CAST(date_diff('day', order_date, CAST(arrived_at AS DATE)) AS INTEGER) AS lateness_days
FROM dated
WHERE order_date IS NOT NULL AND date_diff('day', order_date, CAST(arrived_at AS DATE)) >= 3
"""
