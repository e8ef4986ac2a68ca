"""Lines of very frequent customers and products are spread over all tasks when joined to large masters."""

from pyspark.sql import functions as F

from tests.conftest import as_bag
from tillstar.operators.enrich import frequent_keys, match_large_masters, match_masters, match_snapshots


def made_up_lines(spark, rows=4000):
    """A quarter of the lines are of customer 7, half of product 3; many ids are in no master."""
    n = F.col("id")
    return spark.range(rows, numPartitions=8).select(
        n.alias("line_no"), F.when(n % 4 == 0, 7).otherwise(n + 100).cast("long").alias("customer_id"),
        F.when(n % 2 == 0, 3).otherwise(n % 700 + 10).cast("long").alias("product_id")).persist()


def masters(spark):
    customers = spark.range(3000).select(F.col("id").alias("customer_id"), F.concat(F.lit("c"), "id").alias("customer_name"))
    products = spark.range(400).select(F.col("id").alias("product_id"), F.concat(F.lit("p"), "id").alias("product_name"))
    return customers, products


def test_same_rows_as_a_plain_join(spark):
    lines = made_up_lines(spark)
    assert frequent_keys(lines) == {"customer_id": [7], "product_id": [3]}
    columns = ["line_no", "customer_id", "product_id", "customer_name", "product_name", "_has_customer", "_has_product"]
    got = match_large_masters(lines, *masters(spark)).select(columns).collect()
    assert len(got) == 4000
    assert as_bag(got) == as_bag(match_masters(lines, *masters(spark)).select(columns).collect())


def test_no_task_gets_far_more_lines_than_the_others(spark):
    lines = made_up_lines(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        matched = match_large_masters(lines, *masters(spark))
        sizes = [r.n for r in matched.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < 1.5 * 4000 / 8


def test_a_frequent_customer_missing_from_the_master_and_an_empty_increment(spark):
    lines = made_up_lines(spark)
    customers, products = masters(spark)
    got = match_large_masters(lines, customers.where("customer_id <> 7"), products)
    assert got.where("customer_id = 7 and not _has_customer").count() == 1000
    assert match_large_masters(lines.limit(0), customers, products).count() == 0


def test_snapshots_of_any_size_match_the_same_lines(spark):
    lines = made_up_lines(spark)
    columns = ["line_no", "customer_id", "product_id", "customer_name", "product_name", "_has_customer", "_has_product"]
    want = as_bag(match_masters(lines, *masters(spark)).select(columns).collect())
    for most in (0, 1000, 10_000):  # both shuffled, only products sent, both sent
        assert as_bag(match_snapshots(lines, *masters(spark), most=most).select(columns).collect()) == want
