"""Feed validation: split landed lines into typed sale lines and rejects.

Line 1 of every file is its header and is neither a sale nor a reject.  A data
line is valid when its six positional fields are present and the order,
product and customer ids (64-bit) and the quantity (32-bit) read as signed
integers after trimming spaces.  The first failing rule gives the reason.
Order date and time id are kept as text; any text passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numbers import parse_int, parse_long
from tillstar.schemas import FEED_FIELDS, VALID_LINE_COLUMNS

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("short_row", "bad_order_id", "bad_product_id", "bad_quantity", "bad_customer_id")


def data_lines(lines: DataFrame) -> DataFrame:
    """Feed lines that are not file headers."""
    return lines.filter(F.col("line_no") > 1)


def check_lines(lines: DataFrame) -> DataFrame:
    """Every data line with typed fields and ``reason`` (NULL when the line is valid).

    Output: file_name, line_no, arrived_at, the raw text of the four integer
    fields (raw_order_id, raw_product_id, raw_quantity, raw_customer_id), typed
    order_id, order_date, product_id, quantity, customer_id, time_id, reason.
    """
    order_id = parse_long("order_id")
    product_id = parse_long("product_id")
    quantity = parse_int("quantity")
    customer_id = parse_long("customer_id")
    short = None
    for name in FEED_FIELDS:
        cond = F.col(name).isNull()
        short = cond if short is None else (short | cond)
    reason = (F.when(short, F.lit("short_row"))
              .when(order_id.isNull(), F.lit("bad_order_id"))
              .when(product_id.isNull(), F.lit("bad_product_id"))
              .when(quantity.isNull(), F.lit("bad_quantity"))
              .when(customer_id.isNull(), F.lit("bad_customer_id")))
    return data_lines(lines).select(
        "file_name", "line_no", "arrived_at",
        F.col("order_id").alias("raw_order_id"),
        F.col("product_id").alias("raw_product_id"),
        F.col("quantity").alias("raw_quantity"),
        F.col("customer_id").alias("raw_customer_id"),
        order_id.alias("order_id"),
        "order_date",
        product_id.alias("product_id"),
        quantity.alias("quantity"),
        customer_id.alias("customer_id"),
        "time_id",
        reason.alias("reason"),
    )


def valid_lines(checked: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Typed sale lines that passed validation."""
    cols = list(VALID_LINE_COLUMNS) + (["arrived_at"] if keep_arrival else [])
    return checked.filter(F.col("reason").isNull()).select(*cols)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Lines that failed validation, with the first failing rule."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "raw_order_id", "reason")


def fail_on_reject(checked: DataFrame) -> DataFrame:
    """Strict mode: the job fails at the first invalid line it meets."""
    message = F.concat(F.lit("invalid feed line "), F.col("file_name"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    return checked.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.col("reason")))
