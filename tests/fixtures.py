"""A twelve-line feed, two small masters and their expected star.

All names and numbers are made up for the tests.  The lines cover a
Saturday and a Sunday, a two-line order, a product with no price, a time
suffix, an unknown product, an unknown customer, another year and a date
that does not parse.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

CUSTOMERS = [(1, "Ada", "F"), (2, "Ben", "M"), (3, "Cy", "M")]

PRODUCTS = [
    (10, "Kettle", Decimal("20.00"), 100, "Acme", 1, "North"),
    (11, "Mug", Decimal("5.00"), 100, "Acme", 1, "North"),
    (12, "Lamp", Decimal("40.00"), 200, "Brill", 2, "South"),
    (13, "Sample", None, 200, "Brill", 2, "South"),
]

# (order_id, order_date, product_id, quantity, customer_id, time_id) of data lines 1..12
SALES = [
    ("1", "2019-01-05", "10", "1", "1", "1"),
    ("2", "2019-01-07", "10", "2", "2", "2"),
    ("3", "2019-02-03", "10", "1", "1", "3"),
    ("4", "2019-04-10", "10", "12", "2", "4"),
    ("4", "2019-04-10", "11", "2", "2", "4"),
    ("5", "2019-03-15", "13", "3", "1", "5"),
    ("6", "2019-06-30 18:45:00", "12", "1", "1", "6"),
    ("7", "2019-07-01", "99", "1", "1", "7"),
    ("8", "2019-07-01", "11", "1", "9", "7"),
    ("9", "2019-12-02", "11", "4", "2", "8"),
    ("10", "2018-12-31", "11", "2", "1", "9"),
    ("11", "not-a-date", "12", "1", "2", "10"),
]

HEADER = ("Order ID", "Order Date", "ProductID", "Quantity", "CustomerID", "Time ID")
ARRIVED = datetime(2020, 1, 2, 3, 4, 5)
LINE_SCHEMA = ("order_id string, order_date string, product_id string, quantity string, "
               "customer_id string, time_id string, extra string, file_name string, line_no int, "
               "arrived_at timestamp")


def feed_rows(file_name: str = "pos/a.csv"):
    rows = [(*HEADER, None, file_name, 1, ARRIVED)]
    for i, sale in enumerate(SALES, start=2):
        rows.append((*sale, None, file_name, i, ARRIVED))
    return rows


def feed(spark):
    return spark.createDataFrame(feed_rows(), LINE_SCHEMA)


def customer_master(spark):
    stamp = datetime(2021, 1, 1)
    return spark.createDataFrame([(*c, stamp) for c in CUSTOMERS],
                                 "customer_id bigint, customer_name string, gender string, extracted_at timestamp")


def product_master(spark):
    stamp = datetime(2021, 1, 1)
    return spark.createDataFrame(
        [(*p, stamp) for p in PRODUCTS],
        "productID bigint, productName string, productPrice decimal(12,2), supplierID bigint, "
        "supplierName string, storeID bigint, storeName string, extracted_at timestamp")
