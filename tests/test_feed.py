import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillstar.operators.enrich import sent_if_small
from tillstar.operators.snapshot import customer_snapshot, product_snapshot
from tillstar.operators.validate import check_lines, fail_on_reject, rejected_lines, valid_lines
from tillstar.plans.feed import duplicate_lines, enrich_feed, file_audit, order_conflicts

ODD_LINES = [
    # Made-up dirty lines: padding, junk ids, decimals, overflow, short rows.
    ("0012", " 2019-1-5", " 10 ", "3", "1", "20190105", "note, with comma", "b.csv", 2, datetime(2020, 1, 1)),
    ("N/A", "2019-01-05", "10", "1", "1", "1", None, "b.csv", 3, datetime(2020, 1, 1)),
    ("5", "2019-01-05", "SKU-10", "1", "1", "1", None, "b.csv", 4, datetime(2020, 1, 1)),
    ("5", "2019-01-05", "10", "7.0", "1", "1", None, "b.csv", 5, datetime(2020, 1, 1)),
    ("5", "2019-01-05", "10", "2147483648", "1", "1", None, "b.csv", 6, datetime(2020, 1, 1)),
    ("5", "2019-01-05", "10", "1", "", "1", None, "b.csv", 7, datetime(2020, 1, 1)),
    ("5", "2019-01-05", "10", None, None, None, None, "b.csv", 8, datetime(2020, 1, 1)),
    ("", None, None, None, None, None, None, "b.csv", 9, datetime(2020, 1, 1)),
    ("6", "junk", "11", "-2", "2", "", None, "b.csv", 10, datetime(2020, 1, 1)),
    ("Order ID", "Order Date", "ProductID", "Quantity", "CustomerID", "Time ID", None, "b.csv", 1,
     datetime(2020, 1, 1)),
]


def odd_feed(spark):
    return spark.createDataFrame(ODD_LINES, fx.LINE_SCHEMA)


def test_reasons_in_order(spark):
    got = {r.line_no: r.reason for r in rejected_lines(check_lines(odd_feed(spark))).collect()}
    assert got == {3: "bad_order_id", 4: "bad_product_id", 5: "bad_quantity", 6: "bad_quantity",
                   7: "bad_customer_id", 8: "short_row", 9: "short_row"}


def test_valid_lines_are_typed(spark):
    rows = {r.line_no: r for r in valid_lines(check_lines(odd_feed(spark))).collect()}
    assert set(rows) == {2, 10}
    assert (rows[2].order_id, rows[2].product_id, rows[2].quantity, rows[2].order_date) == (12, 10, 3, " 2019-1-5")
    assert rows[10].quantity == -2 and rows[10].time_id == ""


def test_strict_mode_fails(spark):
    with pytest.raises(Exception, match="invalid feed line"):
        fail_on_reject(check_lines(odd_feed(spark))).collect()


def test_enriched_plus_unmatched_equals_valid(spark):
    staged, unmatched, rejected = enrich_feed(fx.feed(spark), fx.customer_master(spark), fx.product_master(spark))
    assert rejected.count() == 0
    assert staged.count() == 10 and unmatched.count() == 2
    assert {(r.line_no, r.reason) for r in unmatched.collect()} == {(9, "unknown_product"), (10, "unknown_customer")}
    total = staged.agg(F.sum("total_sale")).first()[0]
    assert float(total) == 440.0
    sample = staged.filter("line_no = 7").first()
    assert sample.product_price == 0 and sample.total_sale == 0


def test_snapshots_pick_latest_version(spark):
    customers = spark.createDataFrame([
        (1, "Old", "F", datetime(2020, 1, 1)), (1, "New", "f", datetime(2021, 1, 1)),
        (2, "Bea", None, datetime(2021, 1, 1)), (2, "Bea", "F", datetime(2021, 1, 1)),
        (None, "Nobody", "M", datetime(2021, 1, 1)),
    ], "customer_id bigint, customer_name string, gender string, extracted_at timestamp")
    got = {r.customer_id: (r.customer_name, r.gender) for r in customer_snapshot(customers).collect()}
    assert got == {1: ("New", "f"), 2: ("Bea", "F")}
    products = spark.createDataFrame([
        (5, "A", None, None, None, None, None, datetime(2021, 1, 1)),
        (5, "B", Decimal("1.50"), 7, "S", 9, "T", datetime(2020, 1, 1)),
    ], "productID bigint, productName string, productPrice decimal(12,2), supplierID bigint, "
       "supplierName string, storeID bigint, storeName string, extracted_at timestamp")
    row = product_snapshot(products).first()
    assert (row.product_name, float(row.product_price), row.supplier_id, row.store_id, row.store_name) == \
        ("A", 0.0, 0, 0, None)


def test_audit_duplicates_and_conflicts(spark):
    lines = fx.feed_rows("pos/a.csv") + [
        (*fx.SALES[0], None, "pos/b.csv", 2, datetime(2020, 2, 1)),
        ("1", "2019-01-06", "11", "1", "2", "1", None, "pos/b.csv", 3, datetime(2020, 2, 1)),
    ]
    feed = spark.createDataFrame(lines, fx.LINE_SCHEMA)
    audit = {r.file_name: r for r in file_audit(feed, fx.customer_master(spark), fx.product_master(spark)).collect()}
    a = audit["pos/a.csv"]
    assert (a.lines, a.data_lines, a.valid_lines, a.rejected_lines, a.enriched_lines, a.unmatched_lines) == \
        (13, 12, 12, 0, 10, 2)
    assert str(a.min_order_date) == "2018-12-31" and str(a.max_order_date) == "2019-12-02"
    dup = duplicate_lines(feed).collect()
    assert len(dup) == 1 and dup[0].copies == 2 and dup[0].files == 2
    conflicts = {r.order_id: (r.lines, r.customers, r.dates) for r in order_conflicts(feed).collect()}
    assert conflicts == {1: (3, 2, 2)}


def test_small_products_reach_the_lines_without_a_shuffle(spark):
    lines = spark.createDataFrame([(1, 10), (2, 11), (3, 99)], "line_no int, product_id bigint")
    products = spark.createDataFrame([(10, "soap"), (11, "salt")], "product_id bigint, product_name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the snapshot were above the planner's limit
    try:
        for most, join in ((2, "BroadcastHashJoin"), (1, "SortMergeJoin")):
            joined = lines.join(sent_if_small(products, most), "product_id", "left")
            assert join in joined._jdf.queryExecution().executedPlan().toString()
            assert {(r.line_no, r.product_name) for r in joined.collect()} == {(1, "soap"), (2, "salt"), (3, None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def landed(spark, rows):
    columns = "order_id string, order_date string, product_id string, quantity string, customer_id string, time_id string"
    return spark.createDataFrame([(*r, f"f{i % 2}.csv", 2 + i, datetime(2020, 1, 1 + i)) for i, r in enumerate(rows)],
                                 columns + ", file_name string, line_no int, arrived_at timestamp")


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_values_are_gathered_for_clashing_orders_only(spark):
    lines = landed(spark, [("1", "2019-01-05", "10", "1", "7", "1"), ("1", "2019-01-06", "10", "1", "7", "1"), ("1", "junk", "10", "1", "7", "1"),
                           ("2", "2019-01-05", "10", "1", "7", "1"), ("2", "2019-1-5", "10", "1", "7", "1"),
                           ("3", "junk", "10", "1", "7", "1"), ("3", "junk", "10", "1", "8", "1")])
    found = order_conflicts(lines)
    assert {tuple(r) for r in found.collect()} == {(1, 3, 1, 2), (3, 2, 2, 0)}
    plan = plan_of(found)
    assert "Expand" in plan and plan.index("Expand") < plan.index("LeftSemi")


def test_texts_are_grouped_for_repeated_lines_only(spark):
    lines = landed(spark, [("1", None, "10", "1", "7", "1"), ("1", None, "10", "1", "7", "1"), ("1", "10", None, "1", "7", "1"),
                           ("2", "", "10", "1", "7", "1")])
    found = duplicate_lines(lines)
    assert [tuple(r) for r in found.collect()] == [("1", None, "10", "1", "7", "1", 2, 2, datetime(2020, 1, 1), datetime(2020, 1, 2))]
    assert "LeftSemi" in plan_of(found)
