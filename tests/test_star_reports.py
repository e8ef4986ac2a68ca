import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillstar.plans.feed import enrich_feed
from tillstar.plans.star import FACT_BY_ORDER, build_star, create_star, load_star, read_star

ORDER = ("file_name", "line_no")


@pytest.fixture(scope="module")
def staged(spark):
    return enrich_feed(fx.feed(spark), fx.customer_master(spark), fx.product_master(spark))[0].persist()


@pytest.fixture(scope="module")
def star(staged):
    return build_star(staged, order_by=ORDER)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dimensions_and_fact(star, staged):
    counts = {n: star.table(n).count() for n in ("dim_product", "dim_customer", "dim_supplier",
                                                  "dim_store", "dim_time", "fact_sales")}
    assert counts == {"dim_product": 4, "dim_customer": 2, "dim_supplier": 2, "dim_store": 2,
                      "dim_time": 9, "fact_sales": 10}
    assert float(star.fact.agg(F.sum("sales")).first()[0]) == 440.0
    by_order = build_star(staged, order_by=ORDER, fact_key=FACT_BY_ORDER).fact
    assert by_order.count() == 9 and float(by_order.agg(F.sum("sales")).first()[0]) == 430.0
    assert star.dim_time.filter("order_id = 11").first().order_date is None


def test_load_is_insert_only_and_rerunnable(spark, staged, scratch):
    warehouse = f"{scratch}/warehouse"
    first = {r.table_name: r.rows_loaded for r in load_star(spark, staged, warehouse, "1", order_by=ORDER).collect()}
    assert first["fact_sales"] == 10 and first["dim_time"] == 9
    again = {r.table_name: r.rows_loaded for r in load_star(spark, staged, warehouse, "2", order_by=ORDER).collect()}
    assert set(again.values()) == {0}
    retried = {r.table_name: r.rows_loaded for r in load_star(spark, staged, warehouse, "1", order_by=ORDER).collect()}
    assert retried == first
    renamed = staged.withColumn("product_name", F.lit("Renamed"))
    load_star(spark, renamed, warehouse, "3", order_by=ORDER)
    stored = read_star(spark, warehouse)
    assert {r.product_name for r in stored.dim_product.collect()} == {"Kettle", "Mug", "Lamp", "Sample"}
    assert stored.fact.count() == 10


def test_large_loads_store_the_same_fact(spark, staged, scratch):
    """Keys that come once, again in the load, or are stored already: the first row wins, as in small loads."""
    twice = staged.unionByName(staged.where("line_no % 2 = 0").withColumn("quantity", F.lit(99)).withColumn("line_no", F.lit(1000)))
    facts = []
    for large in (True, False):
        warehouse = f"{scratch}/large-{large}"
        load_star(spark, staged.where("line_no <= 4"), warehouse, "1", order_by=ORDER, summarize=False, large=large)
        load_star(spark, twice, warehouse, "2", order_by=ORDER, summarize=False, large=large)
        facts.append(sorted(map(repr, read_star(spark, warehouse).fact.collect())))
    assert facts[0] == facts[1] and len(facts[0]) == 10
    hashes = spark.read.parquet(f"{scratch}/large-True/repeated_keys/2").count()
    assert 0 < hashes < 10  # the others are stored without a shuffle


def test_created_star_is_empty_then_loads(spark, staged, scratch):
    warehouse = f"{scratch}/created"
    create_star(spark, warehouse)
    empty = read_star(spark, warehouse)
    assert empty.fact.count() == 0 and "sales" in empty.fact.columns
    load_star(spark, staged, warehouse, "1", order_by=ORDER, summarize=False)
    assert read_star(spark, warehouse).fact.count() == 10


def test_two_batches_and_a_stream_share_a_warehouse(spark, scratch):
    """Different loads never replace each other's rows; a repeated load changes nothing."""
    from tillstar.sources import warehouse as wh
    rows = lambda keys, value: spark.createDataFrame([(k, value) for k in keys], "order_id long, v string")
    stored = lambda: sorted((r.order_id, r.v) for r in wh.read_stored(spark, scratch, "t").collect())
    for load_id, keys, value in (("2020-01-01", (1, 2, 3), "a"), ("stream-0", (3, 4), "b"), ("2019-12-31", (4, 5), "c"),
                                 ("stream-0", (3, 4), "b"), ("2020-01-01", (1, 2, 3), "a")):
        wh.insert_if_absent(spark, scratch, "t", rows(keys, value), ["order_id"], load_id)
    assert stored() == [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "c")]
