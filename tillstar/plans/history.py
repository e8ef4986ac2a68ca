"""Every version of a product with the time it was valid.

The product dimension keeps the first row stored for a key.  This table keeps
all of them: each master extract closes the version whose values it changed
and opens a new one.

A load appends only the versions that it opened or closed, as a partition of
its own.  A version that was open in one load and closed in a later one has a
row in both; the later row counts.  So nothing stored is rewritten, a load
costs no more than the products it changed, and a load that fails halfway and
runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.snapshot import latest_by_key
from tillstar.schemas import PRICE, PRODUCT_SOURCE_NAMES
from tillstar.session import fresh_dir
from tillstar.sources import tables
from tillstar.sources import warehouse as wh

TABLE = "product_history"
ATTRIBUTES = ("product_name", "product_price", "supplier_id", "supplier_name", "store_id", "store_name")
_VERSION = ("product_id bigint, version_no int, product_name string, product_price decimal(12,2), supplier_id bigint, "
            "supplier_name string, store_id bigint, store_name string, valid_from timestamp, valid_to timestamp")


def product_observations(master: DataFrame) -> DataFrame:
    """What each extract says about each product: one row per product id and extraction time.

    Of several rows the greatest by price, name, supplier and store counts.
    NULL price, supplier id and store id read as 0; rows without a product id
    or a time are left out.
    """
    order = ["productPrice", "productName", "supplierID", "supplierName", "storeID", "storeName"]
    rows = latest_by_key(master, ["productID", "extracted_at"], order, order)
    named = rows.select("extracted_at", *[F.col(old).alias(new) for old, new in PRODUCT_SOURCE_NAMES.items()])
    return named.select("product_id", F.col("extracted_at").alias("valid_from"), "product_name",
                        F.coalesce(F.col("product_price").cast(PRICE), F.lit(0).cast(PRICE)).alias("product_price"),
                        F.coalesce("supplier_id", F.lit(0)).cast("bigint").alias("supplier_id"), "supplier_name",
                        F.coalesce("store_id", F.lit(0)).cast("bigint").alias("store_id"), "store_name")


def _changes(observed: DataFrame, current: DataFrame) -> DataFrame:
    """Versions that ``observed`` opens or closes, given the ``current`` version of each product."""
    since = current.select("product_id", F.col("valid_from").alias("since"))
    newer = observed.join(since, "product_id", "left").where("since is null or valid_from > since").drop("since")
    touched = current.join(newer.select("product_id").distinct(), "product_id", "left_semi")
    rows = newer.withColumn("version_no", F.lit(None).cast("int")).unionByName(touched.drop("valid_to"))

    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    values = F.struct(*ATTRIBUTES)
    differs = F.lag(F.lit(True)).over(by_time).isNull() | ~values.eqNullSafe(F.lag(values).over(by_time))
    versions = rows.withColumn("opens", differs).where("opens")
    first = F.first("version_no").over(by_time)  # the stored version comes first, if there is one
    numbered = versions.select("*", (F.coalesce(first, F.lit(1)) + F.row_number().over(by_time) - 1).alias("number"),
                               F.lead("valid_from").over(by_time).alias("valid_to"))
    return (numbered.where("version_no is null or valid_to is not null")
            .select("product_id", F.col("number").cast("int").alias("version_no"), *ATTRIBUTES, "valid_from", "valid_to"))


def _stored(spark: SparkSession, warehouse: str) -> tuple[DataFrame, int]:
    """All versions as the last load left them, and the number of the next load."""
    table = wh.read_stored(spark, warehouse, TABLE)
    if table is None:
        return spark.createDataFrame([], _VERSION), 1
    load = F.col(wh.LOAD_COLUMN).cast("int")
    columns = [*ATTRIBUTES, "valid_from", "valid_to"]
    latest = table.groupBy("product_id", "version_no").agg(F.max_by(F.struct(*columns), load).alias("v"))
    return latest.select("product_id", "version_no", "v.*"), (table.agg(F.max(load)).first()[0] or 0) + 1


def apply_extract(spark: SparkSession, master: DataFrame, warehouse: str) -> None:
    """Bring the stored history up to date with one or more product master extracts.

    Extracts are applied in the order of their time.  Rows no later than the
    start of their product's current version change nothing, which makes a
    rerun harmless; to add an extract older than those applied, build the
    history anew from all of them.
    """
    versions, load = _stored(spark, warehouse)
    changes = _changes(product_observations(master), versions.where("valid_to is null"))
    wh.write_batch(changes, warehouse, TABLE, load)


def read_product_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per version; ``is_current`` marks the latest of each product."""
    return _stored(spark, warehouse)[0].withColumn("is_current", F.col("valid_to").isNull())


def run_product_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the older half of the extracts, then the newer half, to one stored history."""
    warehouse, master = fresh_dir(spark, "warehouse"), tables.product_master(spark, data_dir)
    first, last = master.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    if first is not None:
        middle = F.lit(first + (last - first) / 2)
        apply_extract(spark, master.where(F.col("extracted_at") <= middle), warehouse)
        apply_extract(spark, master.where(F.col("extracted_at") > middle), warehouse)
    return read_product_history(spark, warehouse)


# The same history from all extracts at once (DuckDB dialect).
PRODUCT_DIMENSION_HISTORY_SQL = """
WITH seen AS (
  SELECT productID AS product_id, extracted_at, productName AS product_name, COALESCE(productPrice, 0) AS product_price,
         COALESCE(supplierID, 0) AS supplier_id, supplierName AS supplier_name, COALESCE(storeID, 0) AS store_id,
         storeName AS store_name
  FROM product_master WHERE productID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY productID, extracted_at ORDER BY productPrice DESC NULLS LAST,
    productName DESC NULLS LAST, supplierID DESC NULLS LAST, supplierName DESC NULLS LAST,
    storeID DESC NULLS LAST, storeName DESC NULLS LAST) = 1),
kept AS (
  SELECT * FROM seen WINDOW t AS (PARTITION BY product_id ORDER BY extracted_at)
  QUALIFY lag(product_id) OVER t IS NULL
       OR (product_name, product_price, supplier_id, supplier_name, store_id, store_name) IS DISTINCT FROM
          (lag(product_name) OVER t, lag(product_price) OVER t, lag(supplier_id) OVER t, lag(supplier_name) OVER t,
           lag(store_id) OVER t, lag(store_name) OVER t))
SELECT product_id, CAST(row_number() OVER t AS INT) AS version_no, product_name, CAST(product_price AS DECIMAL(12,2)) AS product_price,
       supplier_id, supplier_name, store_id, store_name, extracted_at AS valid_from,
       lead(extracted_at) OVER t AS valid_to, lead(extracted_at) OVER t IS NULL AS is_current
FROM kept WINDOW t AS (PARTITION BY product_id ORDER BY extracted_at)
"""
