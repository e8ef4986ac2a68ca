"""JDBC masters in and staging out.

Masters are read in parallel by key range (``partitionColumn`` with bounds
taken from the table itself), and staging rows are appended in batches.  A
JDBC append is at-least-once; the star load's insert-if-absent absorbs a
repeated batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schemas import PRODUCT_SOURCE_NAMES


def _bounds(spark: SparkSession, url: str, table: str, key: str, props: dict) -> tuple[int, int]:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, query, properties=props).first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_keyed_table(spark: SparkSession, url: str, table: str, key: str,
                     num_partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Read a master table split into ``num_partitions`` key ranges read in parallel."""
    props = dict(properties or {})
    lo, hi = _bounds(spark, url, table, key, props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=props)


def read_customer_master(spark: SparkSession, url: str, table: str = "customers_data",
                         num_partitions: int = 16, properties: dict | None = None) -> DataFrame:
    return read_keyed_table(spark, url, table, "customer_id", num_partitions, properties)


def read_product_master(spark: SparkSession, url: str, table: str = "products_data",
                        num_partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Product master with its source (camelCase) column names kept."""
    return read_keyed_table(spark, url, table, "productID", num_partitions, properties)


def write_staging(enriched: DataFrame, url: str, table: str, batch_size: int = 10000,
                  properties: dict | None = None) -> None:
    """Append enriched rows to a JDBC staging table in batched round trips."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    enriched.write.jdbc(url, table, mode="append", properties=props)


def camel_to_snake_products(products: DataFrame) -> DataFrame:
    """Rename the product master's camelCase columns to ours, keeping others."""
    return products.select(*[F.col(c).alias(PRODUCT_SOURCE_NAMES.get(c, c)) for c in products.columns])
