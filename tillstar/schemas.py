"""Column layouts of the feed, the masters, staging and the star."""

from __future__ import annotations

from pyspark.sql import types as T

# The six positional fields of a feed line, in file order.
FEED_FIELDS = ("order_id", "order_date", "product_id", "quantity", "customer_id", "time_id")

# Landed-line layout: raw field text, the text after the sixth field, and where
# the line came from.
FEED_LINE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
    + [
        T.StructField("extra", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Typed, validated feed lines.
VALID_LINE_COLUMNS = ("file_name", "line_no", "order_id", "order_date", "product_id",
                      "quantity", "customer_id", "time_id")

# Staging (enriched sale lines) in insert order.
STAGING_COLUMNS = ("order_id", "order_date", "product_name", "product_price", "product_id",
                   "quantity", "customer_id", "customer_name", "gender", "supplier_id",
                   "supplier_name", "store_id", "store_name", "time_id", "total_sale")

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "gender")
PRODUCT_COLUMNS = ("product_id", "product_name", "product_price", "supplier_id",
                   "supplier_name", "store_id", "store_name")

# Product master as the source system names it, mapped to our names.
PRODUCT_SOURCE_NAMES = {
    "productID": "product_id",
    "productName": "product_name",
    "productPrice": "product_price",
    "supplierID": "supplier_id",
    "supplierName": "supplier_name",
    "storeID": "store_id",
    "storeName": "store_name",
}

PRICE = T.DecimalType(12, 2)
MONEY = T.DecimalType(18, 2)

# Star tables: key columns and value columns, in stored order.
STAR_TABLES = {
    "dim_product": (("product_id",), ("product_name", "product_price", "quantity")),
    "dim_customer": (("customer_id",), ("customer_name", "gender")),
    "dim_supplier": (("supplier_id",), ("supplier_name",)),
    "dim_store": (("store_id",), ("store_name",)),
    "dim_time": (("order_id",), ("time_id", "order_date")),
}
FACT_VALUES = ("customer_id", "product_id", "store_id", "supplier_id", "sales", "quantity")
DIMENSION_ORDER = ("dim_product", "dim_customer", "dim_supplier", "dim_store", "dim_time")

# Declared text limits of the warehouse (characters).
NAME_LIMIT = 255
GENDER_LIMIT = 50
