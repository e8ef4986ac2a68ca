"""Months that have closed keep their postings when later files are loaded."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests import fixtures as fx
from tillstar.plans.month_close import post_load, posted_months
from tillstar.plans.warehouse_jobs import feed_to_star
from tillstar.schemas import FEED_LINE_SCHEMA


def made_up_lines(spark, *sales):
    """Feed lines of one known customer and product: order, order date, time of arrival."""
    rows = [(str(order), day, "1", "1", "1", "0", None, f"{landed:%m%d%H%M}.csv", 2, landed) for order, day, landed in sales]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def load(spark, warehouse, name, lines):
    customers = spark.createDataFrame([(1, "Ann", "F", datetime(2019, 1, 1))],
                                      "customer_id long, customer_name string, gender string, extracted_at timestamp")
    products = fx.product_master(spark).limit(1).withColumn("productID", F.lit(1).cast("long"))
    feed_to_star(spark, lines, customers, products, warehouse, name)
    post_load(spark, warehouse, name)


def months(spark, warehouse):
    return sorted(((r.posting_month, r.sale_month, r.sales_lines) for r in posted_months(spark, warehouse).collect()), key=str)


def test_late_sales_go_to_the_earliest_open_month(spark, scratch):
    jan, feb, mar = date(2019, 1, 1), date(2019, 2, 1), date(2019, 3, 1)
    first = made_up_lines(spark, (1, "2019-01-20", datetime(2019, 1, 21)), (2, "2019-01-31", datetime(2019, 2, 3, 23, 59)))
    load(spark, scratch, "one", first)
    assert months(spark, scratch) == [(jan, jan, 2)]
    second = made_up_lines(spark, (3, "2019-01-31", datetime(2019, 2, 4)), (4, "junk", datetime(2019, 3, 3)),
                           (5, "2019-03-09", datetime(2019, 2, 20)), (1, "2019-01-20", datetime(2019, 2, 25)))
    for _ in range(2):  # the same load again posts nothing twice
        load(spark, scratch, "two", second)
        assert months(spark, scratch) == sorted([(jan, jan, 2), (feb, jan, 1), (feb, None, 1), (mar, mar, 1)], key=str)
