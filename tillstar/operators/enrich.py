"""Enrichment of sale lines with customer and product master data.

Logically an inner equi-join of each sale line to both master snapshots; the
lines the join drops are returned separately with the reason.  One pass of two
left joins serves both outputs.  The join strategy is left to the planner:
a small snapshot is broadcast (its size is known from the written snapshot and
checked against the broadcast threshold at runtime by adaptive execution), a
large one is joined by shuffle, where adaptive execution splits the hot keys
(the anonymous till customer, the best-selling products).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import MONEY

#: A key with this share of all lines is joined apart from the others when masters are large.
HOT_SHARE = 0.01
#: A stored snapshot of no more rows is sent to every executor: a few hundred megabytes at most.
SENT_ROWS = 2_000_000

STAGING_OUTPUT = ("file_name", "line_no", "order_id", "order_date", "product_name", "product_price",
                  "product_id", "quantity", "customer_id", "customer_name", "gender", "supplier_id",
                  "supplier_name", "store_id", "store_name", "time_id", "total_sale")


def sent_if_small(snapshot: DataFrame, most: int = SENT_ROWS) -> DataFrame:
    """``snapshot``, marked for broadcast if it has at most ``most`` rows.

    The planner's own limit is lower.  Lines joined to a sent snapshot are not
    shuffled, which costs more than the snapshot once there are many lines.
    """
    return F.broadcast(snapshot) if snapshot.count() <= most else snapshot


def match_masters(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines left-joined to both snapshots, with ``_has_customer`` and ``_has_product``."""
    cust = customers.withColumn("_has_customer", F.lit(True))
    prod = products.withColumn("_has_product", F.lit(True))
    return (lines.join(cust, "customer_id", "left")
            .join(prod, "product_id", "left")
            .withColumn("_has_customer", F.coalesce("_has_customer", F.lit(False)))
            .withColumn("_has_product", F.coalesce("_has_product", F.lit(False))))


def frequent_keys(lines: DataFrame, keys: tuple[str, ...] = ("customer_id", "product_id"),
                  share: float = HOT_SHARE) -> dict[str, list]:
    """Per key column, the values that may fill ``share`` of the rows or more: at most ``1 / share`` of them."""
    most = int(1 / share)
    counts = lines.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.expr(f"approx_top_k({k}, {most}, {100 * most})").alias(k) for k in keys]).first()
    return {k: [top["item"] for top in counts[k] or [] if top["count"] >= share * counts["rows"]] for k in keys}


def _join_spread(lines: DataFrame, master: DataFrame, key: str, hot: list) -> DataFrame:
    """Left join in which rows of ``hot`` keys are dealt evenly over all tasks instead of by key."""
    if not hot:
        return lines.join(master.hint("merge"), key, "left")
    values = [c for c in master.columns if c != key]
    is_hot = F.col(key).isin(hot)
    spread = lines.withColumn("_hot", is_hot).withColumn(
        "_dealt_by", F.when(is_hot, F.xxhash64(*lines.columns)).otherwise(F.col(key)))
    many = master.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_many_{c}") for c in values]).hint("merge")
    few = F.broadcast(master.where(is_hot))  # one row a key
    joined = (spread.join(many, (F.col("_dealt_by") == F.col("_key")) & ~F.col("_hot"), "left")
              .join(few, key, "left"))
    return joined.select(*lines.columns, *[F.coalesce(c, f"_many_{c}").alias(c) for c in values])


def match_large_masters(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Like ``match_masters``, for masters too large to broadcast; ``lines`` should be persisted.

    A customer or product with a hundredth of all lines would gather them in
    one task of a shuffled join.  There are few such keys, so their master rows
    are broadcast and their lines dealt over all tasks.  ``customers`` and
    ``products`` must hold one row per key.
    """
    hot = frequent_keys(lines)
    matched = _join_spread(lines, customers.withColumn("_has_customer", F.lit(True)), "customer_id", hot["customer_id"])
    matched = _join_spread(matched, products.withColumn("_has_product", F.lit(True)), "product_id", hot["product_id"])
    return (matched.withColumn("_has_customer", F.coalesce("_has_customer", F.lit(False)))
            .withColumn("_has_product", F.coalesce("_has_product", F.lit(False))))


def match_snapshots(lines: DataFrame, customers: DataFrame, products: DataFrame, most: int = SENT_ROWS) -> DataFrame:
    """Like ``match_masters``, for stored snapshots of any size with one row per key.

    A snapshot of at most ``most`` rows is sent to the lines, which then stay
    where they are.  For a larger one lines are shuffled, those of frequent keys
    over all tasks, so that no task has to sort all lines of one key.
    """
    def matched(lines: DataFrame, snapshot: DataFrame, key: str, flag: str) -> DataFrame:
        found = snapshot.withColumn(flag, F.lit(True))
        if snapshot.count() <= most:
            joined = lines.join(F.broadcast(found), key, "left")
        else:
            joined = _join_spread(lines, found, key, frequent_keys(lines, (key,))[key])
        return joined.withColumn(flag, F.coalesce(flag, F.lit(False)))

    return matched(matched(lines, products, "product_id", "_has_product"), customers, "customer_id", "_has_customer")


def enriched_rows(matched: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Matched lines as staging rows; sale value = quantity x price, exact to the cent."""
    total = (F.col("quantity").cast("decimal(10,0)") * F.col("product_price")).cast(MONEY)
    cols = [total.alias(c) if c == "total_sale" else F.col(c) for c in STAGING_OUTPUT]
    return (matched.filter(F.col("_has_customer") & F.col("_has_product"))
            .select(*cols, *extra_cols))


def unmatched_reason() -> Column:
    """Which master lacks a line that does not match both."""
    return (F.when(~F.col("_has_customer") & ~F.col("_has_product"), F.lit("unknown_both"))
            .when(~F.col("_has_customer"), F.lit("unknown_customer"))
            .otherwise(F.lit("unknown_product")))


def unmatched_rows(matched: DataFrame) -> DataFrame:
    """Lines whose customer or product is missing from the snapshots, with the reason."""
    return (matched.filter(~(F.col("_has_customer") & F.col("_has_product")))
            .select("file_name", "line_no", "order_id", "customer_id", "product_id",
                    unmatched_reason().alias("reason")))


def enrich(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of sale lines to both masters, as staging rows."""
    return enriched_rows(match_masters(lines, customers, products))


def unmatched(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    return unmatched_rows(match_masters(lines, customers, products))
