"""The star schema: five insert-only dimensions and the sales fact.

Staging rows (enriched sale lines) are projected onto each table.  Per key the
first staging row by a caller-given order supplies the values and later rows
for the key are skipped, so the result never depends on scan order.  The
winner is taken with a grouped ``min`` over a struct (ordering columns first),
aggregated partially on every map task, so a hot key (the anonymous till
customer) never gathers its rows in one place.

Loading into the warehouse is insert-if-absent: a key stored by an earlier
load keeps its row, and re-running a load rewrites only its own partition.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_order_date
from tillstar.functions.numbers import digits_or_zero, round_cents
from tillstar.operators.enrich import sent_if_small
from tillstar.operators.snapshot import first_by_key
from tillstar.schemas import DIMENSION_ORDER, PRICE, STAGING_COLUMNS
from tillstar.sources import warehouse as wh

FACT_BY_LINE = ("order_id", "product_id")
FACT_BY_ORDER = ("order_id",)
#: Up to so many hashes of repeated keys are sent to every executor: a few hundred megabytes at most.
SENT_HASHES = 8_000_000

STAR_SCHEMAS = {
    "dim_product": "product_id bigint, product_name string, product_price decimal(12,2), quantity int",
    "dim_customer": "customer_id bigint, customer_name string, gender string",
    "dim_supplier": "supplier_id bigint, supplier_name string",
    "dim_store": "store_id bigint, store_name string",
    "dim_time": "order_id bigint, time_id bigint, order_date date",
    "fact_sales": ("order_id bigint, product_id bigint, customer_id bigint, store_id bigint, "
                   "supplier_id bigint, sales decimal(18,2), quantity int"),
}
TABLE_ORDER = DIMENSION_ORDER + ("fact_sales",)


@dataclass
class Star:
    """The six star tables as DataFrames."""

    fact: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_supplier: DataFrame
    dim_store: DataFrame
    dim_time: DataFrame

    def table(self, name: str) -> DataFrame:
        return self.fact if name == "fact_sales" else getattr(self, name)

    def fact_with_dates(self) -> DataFrame:
        """Fact rows with their order's date (NULL when the date text did not parse)."""
        return self.fact.join(self.dim_time.select("order_id", "order_date"), "order_id")


def _text(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def fact_rows(staging: DataFrame) -> DataFrame:
    """Staging rows in the columns of the fact."""
    return staging.select(
        "order_id", "product_id", "customer_id", "store_id", "supplier_id",
        round_cents("total_sale").alias("sales"), F.col("quantity").cast("int").alias("quantity"))


def star_candidates(staging: DataFrame, order_by=STAGING_COLUMNS,
                    fact_key=FACT_BY_LINE) -> dict[str, DataFrame]:
    """Per star table, the one row per key that a load of ``staging`` would insert.

    ``order_by`` ranks staging rows (first wins); remaining staging columns are
    appended as tie-breakers so the winner is always the same row.  An order by
    file and line needs none, as rows of one line are copies.
    """
    order = list(order_by)
    if not {"file_name", "line_no"} <= set(order):
        order += [c for c in STAGING_COLUMNS if c not in order_by]
    # Every table is a grouped aggregate straight from staging, so each map
    # task folds its rows per key before the shuffle: an order, customer or
    # product holding a large share of the rows never lands whole in one task.
    # A staging row without an order or product id cannot be loaded.
    by_order = staging.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())

    def first(df, key, values):
        return first_by_key(df, key, order, values)

    fact_values = [c for c in ("order_id", "product_id", "customer_id", "store_id", "supplier_id",
                               "total_sale", "quantity") if c not in fact_key]
    fact = first(by_order, list(fact_key), fact_values)
    fact = fact_rows(fact)
    time = first(by_order, "order_id", ["time_id", "order_date"]).select(
        "order_id", digits_or_zero("time_id").alias("time_id"),
        parse_order_date("order_date").alias("order_date"))
    product = first(staging, "product_id", ["product_name", "product_price", "quantity"]).select(
        "product_id", _text("product_name").alias("product_name"),
        F.col("product_price").cast(PRICE).alias("product_price"),
        F.col("quantity").cast("int").alias("quantity"))
    customer = first(staging, "customer_id", ["customer_name", "gender"]).select(
        "customer_id", _text("customer_name").alias("customer_name"), _text("gender").alias("gender"))
    supplier = first(staging, "supplier_id", ["supplier_name"]).select(
        "supplier_id", _text("supplier_name").alias("supplier_name"))
    store = first(staging, "store_id", ["store_name"]).select(
        "store_id", _text("store_name").alias("store_name"))
    return {"dim_product": product, "dim_customer": customer, "dim_supplier": supplier,
            "dim_store": store, "dim_time": time, "fact_sales": fact}


def build_star(staging: DataFrame, order_by=STAGING_COLUMNS, fact_key=FACT_BY_LINE) -> Star:
    """The star a single load of ``staging`` into an empty warehouse produces, unstored."""
    c = star_candidates(staging, order_by, fact_key)
    return Star(fact=c["fact_sales"], dim_product=c["dim_product"], dim_customer=c["dim_customer"],
                dim_supplier=c["dim_supplier"], dim_store=c["dim_store"], dim_time=c["dim_time"])


# Staging columns each table is projected from (before first-wins), used to
# count the candidate rows a load skipped.
_PROJECTIONS = {
    "dim_product": ("product_id", "product_name", "product_price", "quantity"),
    "dim_customer": ("customer_id", "customer_name", "gender"),
    "dim_supplier": ("supplier_id", "supplier_name"),
    "dim_store": ("store_id", "store_name"),
    "dim_time": ("order_id", "time_id", "order_date"),
}


def _projection(name: str, fact_key) -> tuple[str, ...]:
    if name == "fact_sales":
        return tuple(fact_key) + tuple(c for c in ("order_id", "customer_id", "product_id", "store_id",
                                                   "supplier_id", "total_sale", "quantity")
                                       if c not in fact_key)
    return _PROJECTIONS[name]


def _key(name: str, fact_key) -> list[str]:
    if name == "fact_sales":
        return list(fact_key)
    return [_PROJECTIONS[name][0]]


def _store_fact(spark: SparkSession, staging: DataFrame, warehouse: str, load_id: str, order_by, fact_key) -> None:
    """Store the fact rows of a large load without shuffling those whose key comes once.

    Nearly all do.  A shuffle of key hashes alone finds the others, which come
    again in the load or may be stored already.
    """
    key_hash = F.xxhash64(*fact_key).alias("key_hash")
    hashes = staging.select(key_hash)
    stored = wh.read_stored(spark, warehouse, "fact_sales")
    if stored is not None:
        # A stored key counts as one more row; keys that come only there match no staged row.
        hashes = hashes.unionByName(stored.where(F.col(wh.LOAD_COLUMN) != load_id).select(key_hash))
    again = hashes.groupBy("key_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key_hash")
    path = wh.replace_table(again, f"{warehouse}/repeated_keys", load_id)
    again = sent_if_small(spark.read.schema(again.schema).parquet(path), SENT_HASHES)
    hashed = staging.withColumn("key_hash", key_hash)
    repeated = star_candidates(hashed.join(again, "key_hash", "left_semi"), order_by, fact_key)["fact_sales"]
    once = fact_rows(hashed.join(again, "key_hash", "left_anti").where("order_id is not null and product_id is not null"))
    wh.write_batch(once.unionByName(wh.absent_rows(spark, warehouse, "fact_sales", repeated, fact_key, load_id)),
                   warehouse, "fact_sales", load_id)


def load_star(spark: SparkSession, staging: DataFrame, warehouse: str, load_id: str,
              order_by=STAGING_COLUMNS, fact_key=FACT_BY_LINE, summarize: bool = True, large: bool = True) -> DataFrame | None:
    """Load staging into the stored star: five dimensions, then the fact, each its own commit.

    ``load_id`` names this load among all that ever go into the warehouse.  The
    same id again repeats that load; every new batch needs an id of its own.
    A failure while loading a dimension raises before the fact is written.
    ``large`` spares shuffling most of the fact but takes two jobs more, which
    small increments can do without.

    Returns one row per table: rows_loaded (inserted by this load) and
    rows_skipped (distinct projected staging rows this load did not insert).
    """
    candidates = star_candidates(staging, order_by, fact_key)

    def insert(name: str) -> None:
        wh.insert_if_absent(spark, warehouse, name, candidates[name], _key(name, fact_key), load_id)

    # The dimensions are independent commits and run as concurrent Spark jobs;
    # the fact is committed only after every dimension is.
    with ThreadPoolExecutor(max_workers=len(DIMENSION_ORDER)) as pool:
        list(pool.map(insert, DIMENSION_ORDER))
    if large:
        _store_fact(spark, staging, warehouse, load_id, order_by, fact_key)
    else:
        insert("fact_sales")
    if not summarize:
        return None
    # Distinct projected candidates of all six tables in one pass over staging.
    projected = staging.agg(*[
        F.countDistinct(F.struct(*_projection(name, fact_key))).alias(name) for name in TABLE_ORDER]).first()
    summary = []
    for name in TABLE_ORDER:
        loaded = wh.rows_in_load(spark, warehouse, name, load_id)
        summary.append((name, loaded, max(projected[name] - loaded, 0)))
    return spark.createDataFrame(summary, "table_name string, rows_loaded bigint, rows_skipped bigint")


def load_table(spark: SparkSession, staging: DataFrame, warehouse: str, name: str, load_id: str,
               order_by=STAGING_COLUMNS, fact_key=FACT_BY_LINE) -> DataFrame:
    """Insert the keys of one star table that no other load stored, and return the new rows.

    ``load_summary`` gets a row that tells how many staging rows there were and
    how many of them the load stored or skipped.
    """
    rows = star_candidates(staging, order_by, fact_key)[name]
    stored = wh.insert_if_absent(spark, warehouse, name, rows, _key(name, fact_key), load_id)
    staged, loaded = staging.count(), stored.count()
    summary = spark.createDataFrame([(f"{name}/{load_id}", name, staged, loaded, staged - loaded)],
                                    "load string, table_name string, rows_staged bigint, rows_loaded bigint, rows_skipped bigint")
    wh.insert_if_absent(spark, warehouse, "load_summary", summary, ["load"], f"{name}-{load_id}")
    return stored


def create_star(spark: SparkSession, warehouse: str) -> None:
    """Create the six star tables, empty and typed, unless they already hold rows.

    Readers and views can then be defined before the first load.
    """
    for name in TABLE_ORDER:
        if wh.read_stored(spark, warehouse, name) is None:
            empty = spark.createDataFrame([], STAR_SCHEMAS[name] + f", {wh.LOAD_COLUMN} string")
            empty.write.mode("overwrite").partitionBy(wh.LOAD_COLUMN).parquet(wh.table_path(warehouse, name))


def read_star(spark: SparkSession, warehouse: str) -> Star:
    """The stored star; an empty table reads as no rows."""
    frames = {}
    for name in TABLE_ORDER:
        stored = wh.read_stored(spark, warehouse, name)
        if stored is None:
            stored = spark.createDataFrame([], STAR_SCHEMAS[name])
        frames[name] = stored
    return Star(fact=frames["fact_sales"], dim_product=frames["dim_product"],
                dim_customer=frames["dim_customer"], dim_supplier=frames["dim_supplier"],
                dim_store=frames["dim_store"], dim_time=frames["dim_time"])
