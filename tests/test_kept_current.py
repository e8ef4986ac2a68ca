"""Stored tables that later loads bring up to date: product history, sales summary, loads of several sources."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.conftest import as_bag
from tillstar.plans.history import apply_extract, read_product_history
from tillstar.plans.star import load_star, read_star
from tillstar.plans.summary import read_sales_summary, refresh_sales_summary
from tillstar.plans.warehouse_jobs import feed_to_star
from tillstar.sources import warehouse as wh

MASTER = ("productID bigint, productName string, productPrice decimal(12,2), supplierID bigint, supplierName string, "
          "storeID bigint, storeName string, extracted_at timestamp")


def extract(spark, day, *products):
    """A made-up extract: (product id, name, price) of each product on one day of March."""
    return spark.createDataFrame([(i, name, price and Decimal(price), 1, "Acme", None, "North", datetime(2021, 3, day))
                                  for i, name, price in products], MASTER)


def versions(spark, warehouse):
    return {(r.product_id, r.version_no): (r.product_name, str(r.product_price), r.valid_from.day,
                                           r.valid_to and r.valid_to.day, r.is_current)
            for r in read_product_history(spark, warehouse).collect()}


def test_extracts_close_and_open_versions(spark, scratch):
    assert versions(spark, scratch) == {}
    first = extract(spark, 1, (1, "Mug", "5.00"), (2, "Lamp", None), (None, "Ghost", "1.00"), (2, "Lamp", None))
    apply_extract(spark, first, scratch)
    apply_extract(spark, extract(spark, 2, (1, "Mug", "6.00"), (2, "Lamp", None), (3, None, "2.00")), scratch)
    # Two extracts at once; the mug's first price returns, and of two rows of one time the dearer counts.
    apply_extract(spark, extract(spark, 3, (1, "Mug", "5.00"), (1, "Mug", "4.00")).union(extract(spark, 4, (1, "mug", "5.00"))), scratch)
    expected = {
        (1, 1): ("Mug", "5.00", 1, 2, False), (1, 2): ("Mug", "6.00", 2, 3, False), (1, 3): ("Mug", "5.00", 3, 4, False),
        (1, 4): ("mug", "5.00", 4, None, True), (2, 1): ("Lamp", "0.00", 1, None, True), (3, 1): (None, "2.00", 2, None, True)}
    assert versions(spark, scratch) == expected
    apply_extract(spark, first, scratch)
    apply_extract(spark, extract(spark, 4, (1, "mug", "5.00")), scratch)
    assert versions(spark, scratch) == expected


def fresh_summary(spark, warehouse):
    return (read_star(spark, warehouse).fact_with_dates().groupBy(F.col("order_date").alias("day"), "store_id", "product_id")
            .agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"), F.sum("sales").cast("double").alias("revenue")))


def test_summary_equals_a_fresh_one_after_each_load(spark, scratch, small_dir):
    staging = spark.read.parquet(f"{small_dir}/staging_backlog.parquet")
    parts = {"march": staging.where("order_id % 3 = 0"), "april": staging.where("order_id % 3 < 2")}
    for number, (load, rows) in enumerate(parts.items(), 1):
        load_star(spark, rows, scratch, load, summarize=False)
        refresh_sales_summary(spark, scratch, load, number)
        summary = read_sales_summary(spark, scratch)
        assert as_bag(summary.drop("last_load_no").collect()) == as_bag(fresh_summary(spark, scratch).collect())
        assert summary.agg(F.max("last_load_no")).first()[0] == number
    before = as_bag(read_sales_summary(spark, scratch).collect())
    load_star(spark, parts["march"], scratch, "march", summarize=False)
    refresh_sales_summary(spark, scratch, "march", 1)
    assert as_bag(read_sales_summary(spark, scratch).collect()) == before


def test_refresh_reads_the_fact_of_its_load_only(spark, scratch, small_dir):
    staging = spark.read.parquet(f"{small_dir}/staging_backlog.parquet")
    load_star(spark, staging.where("order_id % 2 = 0"), scratch, "a", summarize=False)
    load_star(spark, staging, scratch, "b", summarize=False)
    refresh_sales_summary(spark, scratch, "b", 2)
    loaded = wh.read_stored(spark, scratch, "fact_sales").where("load_id = 'b'")
    assert read_sales_summary(spark, scratch).agg(F.sum("orders")).first()[0] == loaded.count() > 0
    assert "PartitionFilters: [isnotnull(load_id" in loaded._jdf.queryExecution().executedPlan().toString()


def test_load_ids_are_text(spark, scratch):
    """Ids that look like numbers or dates stay apart."""
    feed, customers, products = fx.feed(spark), fx.customer_master(spark), fx.product_master(spark)
    for day, load in enumerate(("007", "7", "2020-01-01")):
        feed_to_star(spark, feed.where(F.col("line_no") % 3 == day), customers, products, scratch, load)
    fact = wh.read_stored(spark, scratch, "fact_sales")
    per_load = {r.load_id: r["count"] for r in fact.groupBy("load_id").count().collect()}
    assert set(per_load) == {"007", "7", "2020-01-01"}
    assert all(wh.rows_in_load(spark, scratch, "fact_sales", load) == n for load, n in per_load.items())
    summary = {r.table_name: r.rows_loaded for r in load_star(
        spark, wh.read_stored(spark, scratch, "staging").where("load_id = '007'"), f"{scratch}/other", "007").collect()}
    assert summary["fact_sales"] == per_load["007"]
