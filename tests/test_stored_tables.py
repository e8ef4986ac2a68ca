"""Jobs leave the tables they promise, and SQL users find the warehouse by name."""

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillstar.plans import catalog, feed, warehouse_jobs as wj
from tillstar.plans.star import load_table
from tillstar.sources import warehouse as wh


def some_bad_lines(spark):
    """The feed with two lines spoilt for the test."""
    bad = F.col("line_no").isin(3, 4)
    return fx.feed(spark).withColumn("quantity", F.when(bad, "two").otherwise(F.col("quantity")))


def test_feed_load_stores_valid_and_rejected_lines(spark, scratch):
    lines = some_bad_lines(spark)
    valid = feed.ingest_feed(spark, lines, scratch, "monday")
    rejects = wh.read_stored(spark, scratch, "quarantine_rejects")
    assert valid.count() > 0 and rejects.count() > 0
    assert valid.count() + rejects.count() == lines.where("line_no > 1").count()
    assert feed.ingest_feed(spark, lines, scratch, "tuesday").count() == 0


def test_strict_load_fails_and_stores_nothing(spark, scratch):
    with pytest.raises(Exception, match="invalid feed line"):
        feed.ingest_feed(spark, some_bad_lines(spark), scratch, "monday", strict=True)
    assert wh.read_stored(spark, scratch, "sale_lines") is None


def test_clean_feed_leaves_an_empty_quarantine(spark, scratch):
    good = fx.feed(spark).join(feed.ingest_feed(spark, fx.feed(spark), f"{scratch}/a", "x"), feed.LINE_KEY, "left_semi")
    assert feed.quarantine_rejects(spark, good, f"{scratch}/b", "x").count() == 0


def test_staging_accounts_for_every_line(spark, scratch):
    lines = some_bad_lines(spark)
    staged = feed.stage_feed(spark, lines, fx.customer_master(spark), fx.product_master(spark), scratch, "monday")
    others = sum(wh.read_stored(spark, scratch, t).count() for t in ("quarantine_rejects", "quarantine_unmatched"))
    assert staged.count() + others == lines.where("line_no > 1").count()


def test_a_table_load_adds_new_keys_only_and_reports_skipped_rows(spark, small_dir, scratch):
    staging = spark.read.parquet(f"{small_dir}/staging_backlog.parquet")
    some = staging.where("product_id % 2 = 0")
    first = load_table(spark, some, scratch, "dim_product", "a").count()
    second = load_table(spark, staging, scratch, "dim_product", "b")
    assert first > 0 and second.where("product_id % 2 = 0").count() == 0
    report = {r.load: r for r in wh.read_stored(spark, scratch, "load_summary").collect()}
    assert report["dim_product/a"].rows_skipped == some.count() - first
    assert report["dim_product/b"].rows_loaded == second.count()


def test_every_report_has_a_table_and_a_rerun_gives_the_same(spark, small_dir, scratch):
    first = sorted(wj.run_report_suite_export(spark, small_dir, scratch).collect())
    assert len(first) == 10
    for name, rows in first:
        assert spark.read.parquet(f"{scratch}/reports/{name}").count() == rows
    assert sorted(wj.export_reports(spark, scratch).collect()) == first


def test_database_is_found_by_name_and_shows_later_loads(spark, small_dir, scratch):
    staging = spark.read.parquet(f"{small_dir}/staging_backlog.parquet")
    catalog.create_database(spark, "shop_test", f"{scratch}/shop")
    try:
        total = lambda s: s.table("shop_test.store_quarterly_sales").agg(F.sum("total_quarterly_sales")).first()[0] or 0
        other = spark.newSession()
        assert total(other) == 0
        catalog.load_database(spark, staging.where("order_id % 2 = 0"), "shop_test", "even")
        even = total(other)
        catalog.load_database(spark, staging, "shop_test", "all")
        assert 0 < even < total(other)
        listed = catalog.describe_database(spark, "shop_test").collect()
        catalog.create_database(spark, "shop_test", f"{scratch}/elsewhere")
        catalog.load_database(spark, staging, "shop_test", "all")
        assert sorted(catalog.describe_database(spark, "shop_test").collect()) == sorted(listed)
        views = [t for t in spark.catalog.listTables("shop_test") if t.name == "store_quarterly_sales"]
        assert views[0].tableType == "VIEW" and not views[0].isTemporary
        later = spark.newSession()
        assert later.table("shop_test.fact_sales").count() == {r.object_name: r.row_count for r in listed}["fact_sales"] > 0
    finally:
        spark.sql("DROP DATABASE shop_test CASCADE")
