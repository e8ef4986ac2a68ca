"""Plan shape: pushdown and pruning reach the scan; no Python in report plans; no Cartesian products."""

from tillstar.plans import warehouse_jobs as wj
from tillstar.operators.validate import check_lines, valid_lines
from tillstar.sources.tables import feed_lines


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(valid_lines(check_lines(feed_lines(spark, small_dir))))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in text
    assert "extra" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_reports_have_no_python_or_cartesian_product(spark, small_dir):
    for job in (wj.run_top_products_by_daytype, wj.run_store_quarterly_growth, wj.run_monthly_volatility,
                wj.run_product_affinity, wj.run_revenue_rollup, wj.run_daily_sales_spikes):
        text = plan_text(job(spark, small_dir))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_loads_in_landing_order_carry_only_what_they_store(spark):
    from tillstar.plans.star import star_candidates

    columns = ("order_id bigint, order_date string, product_name string, product_price double, product_id bigint, quantity int, "
               "customer_id bigint, customer_name string, gender string, supplier_id bigint, supplier_name string, store_id bigint, "
               "store_name string, time_id string, total_sale double, arrived_at timestamp, file_name string, line_no int")
    staging = spark.createDataFrame([(1,) + (None,) * 17], columns)
    fact = star_candidates(staging, order_by=("arrived_at", "file_name", "line_no"))["fact_sales"]
    carried = plan_text(fact).split("min(struct(")[1].split("))")[0]
    assert "total_sale#" in carried
    assert not any(f"{c}#" in carried for c in ("product_name", "customer_name", "gender", "order_date", "order_id"))


def test_first_by_key_carries_each_column_once(spark):
    from tillstar.operators.snapshot import first_by_key

    rows = spark.createDataFrame([(1, 5, "b"), (1, 4, "c"), (1, 4, "a"), (2, None, "z")], "k int, n int, t string")
    first = first_by_key(rows, "k", ["k", "n", "t"], ["t", "n"])
    assert sorted(map(tuple, first.collect())) == [(1, "a", 4), (2, "z", None)]
    carried = plan_text(first).split("min(struct(")[1].split("))")[0]
    assert carried.count("n#") == 1 and carried.count("t#") == 1 and "k#" not in carried
