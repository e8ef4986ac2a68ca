"""One consistent snapshot of a master extract: one row per key.

The winning version of a key is found with a grouped ``max`` over a struct of
(ordering columns, values), which Spark aggregates partially on each map task:
a key with many versions never gathers all of them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import PRICE, PRODUCT_SOURCE_NAMES


def _pick(df: DataFrame, key, order_cols, value_cols, agg) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    # A column is carried once, and keys not at all: they are equal within a group.
    carried = list(dict.fromkeys(c for c in (*order_cols, *value_cols) if c not in keys))
    fields = [F.col(c).alias(f"c{i}") for i, c in enumerate(carried)] or [F.lit(True).alias("c0")]
    present = None
    for k in keys:
        cond = F.col(k).isNotNull()
        present = cond if present is None else present & cond
    picked = (df.filter(present)
              .groupBy(*keys)
              .agg(agg(F.struct(*fields)).alias("w")))
    return picked.select(*keys, *[F.col(f"w.c{carried.index(c)}").alias(c) for c in value_cols])


def latest_by_key(df: DataFrame, key, order_cols, value_cols) -> DataFrame:
    """Per non-NULL key (one column or several), the row greatest by ``order_cols`` (NULL lowest)."""
    return _pick(df, key, order_cols, value_cols, F.max)


def first_by_key(df: DataFrame, key, order_cols, value_cols) -> DataFrame:
    """Per non-NULL key (one column or several), the row least by ``order_cols`` (NULL first)."""
    return _pick(df, key, order_cols, value_cols, F.min)


def customer_snapshot(master: DataFrame) -> DataFrame:
    """Latest version per customer id; ties go to the greater (name, gender). Text unchanged."""
    return latest_by_key(master, "customer_id",
                         ["extracted_at", "customer_name", "gender"],
                         ["customer_name", "gender"])


def product_snapshot(master: DataFrame) -> DataFrame:
    """Latest version per product id in snake_case; ties go to the greater (price, name).

    NULL price, supplier id and store id read as 0; text is unchanged.
    """
    rest = ["supplierID", "supplierName", "storeID", "storeName"]
    latest = latest_by_key(master, "productID",
                           ["extracted_at", "productPrice", "productName"] + rest,
                           ["productName", "productPrice"] + rest)
    renamed = latest.select(*[F.col(src).alias(dst) for src, dst in PRODUCT_SOURCE_NAMES.items()])
    return renamed.select(
        "product_id", "product_name",
        F.coalesce(F.col("product_price").cast(PRICE), F.lit(0).cast(PRICE)).alias("product_price"),
        F.coalesce("supplier_id", F.lit(0).cast("bigint")).alias("supplier_id"),
        "supplier_name",
        F.coalesce("store_id", F.lit(0).cast("bigint")).alias("store_id"),
        "store_name",
    )
