import itertools
import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.operators.graph import connected_components, settled, weighted_pagerank
from tillstar.plans import estimates
from tillstar.plans.star import Star


def synthetic_star(spark, n_orders=400, seed=7):
    """A made-up star: skewed product popularity, repeat customers, two years of dates."""
    rnd = random.Random(seed)
    fact, time = [], []
    for order in range(1, n_orders + 1):
        customer = rnd.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8])
        day = date(2019, 1, 1) + timedelta(days=rnd.randrange(700))
        time.append((order, 0, None if order % 97 == 0 else day))
        items = set()
        for _ in range(rnd.randint(1, 5)):
            items.add(min(int(rnd.paretovariate(1.2)), 30))
        for product in items:
            qty = rnd.randint(1, 4)
            fact.append((order, product, customer, product % 3, product % 5,
                         Decimal(qty) * Decimal("1.25") * product, qty))
    f = spark.createDataFrame(fact, "order_id bigint, product_id bigint, customer_id bigint, store_id bigint, "
                              "supplier_id bigint, sales decimal(18,2), quantity int")
    t = spark.createDataFrame(time, "order_id bigint, time_id bigint, order_date date")
    return Star(fact=f, dim_product=None, dim_customer=None, dim_supplier=None, dim_store=None, dim_time=t), fact, time


@pytest.fixture(scope="module")
def synth(spark):
    return synthetic_star(spark)


def test_estimates_within_bounds(synth):
    star, fact, time = synth
    dates = {o: d for o, _, d in time}
    exact = {}
    for o, p, c, s, *_ in fact:
        if dates[o] is not None:
            exact.setdefault((s, dates[o].replace(day=1)), set()).add(c)
    got = {(r.store_id, r.month): r.customers_estimate for r in estimates.approx_distinct_customers(star).collect()}
    assert set(got) == set(exact)
    for key, custs in exact.items():
        assert abs(got[key] - len(custs)) <= 0.05 * len(custs)
    quant = {r.store_id: r for r in estimates.approx_line_value_quantiles(star).collect()}
    for store in quant:
        values = sorted(float(r[5]) for r in fact if r[3] == store)
        n = len(values)
        for q, v in ((0.5, quant[store].p50), (0.9, quant[store].p90), (0.99, quant[store].p99)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            # With ties, any rank the value occupies may stand for it.
            assert below + 1 - 0.01 * n <= q * n + 1 and at_or_below + 0.01 * n >= q * n
            assert values[0] <= v <= values[-1]
    counts = {}
    for r in fact:
        counts[r[1]] = counts.get(r[1], 0) + 1
    hitters = {r.product_id: r.est_rows for r in estimates.heavy_hitter_products(star).collect()}
    n = len(fact)
    assert {p for p, c in counts.items() if c >= 0.01 * n} == set(hitters)
    assert all(abs(hitters[p] - counts[p]) <= 0.001 * n for p in hitters)


def test_sample_is_stable_and_near_fraction(spark):
    df = spark.range(200000).withColumnRenamed("id", "order_id").withColumn("product_id", F.lit(1))
    first = estimates.sample_rows(df, ["order_id", "product_id"], 0.01, 42)
    again = estimates.sample_rows(df.repartition(7), ["order_id", "product_id"], 0.01, 42)
    assert sorted(r.order_id for r in first.collect()) == sorted(r.order_id for r in again.collect())
    assert abs(first.count() - 2000) < 200


def test_components_and_rank_against_brute_force(spark):
    rnd = random.Random(3)
    n = 40
    edges = {(a, b): rnd.randint(1, 5) for a, b in itertools.combinations(range(n), 2) if rnd.random() < 0.06}
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    e = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src bigint, dst bigint, weight bigint")
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    got = {r.id: r.component for r in connected_components(vertices, e).collect()}
    assert got == {v: min(u for u in range(n) if find(u) == find(v)) for v in range(n)}
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    W = np.zeros((n, n))
    for (a, b), w in edges.items():
        W[a, b] = W[b, a] = w
    P = np.array([W[i] / W[i].sum() if W[i].sum() else np.full(n, 1.0 / n) for i in range(n)])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * r @ P
    ranks = {x.id: x.rank for x in weighted_pagerank(vertices, both).collect()}
    assert max(abs(ranks[i] - r[i]) / r[i] for i in range(n)) < 1e-6
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)


def test_ranks_settle_where_only_rounding_is_left():
    # Sums over 150,000 vertices keep changing by 2e-15 in total, above the bound.
    changes = [1e-5, 6e-12, 1.4e-15, 2.2e-15, 2.0e-15]
    stops = [settled(now, before, 1e-15) for before, now in zip([math.inf] + changes, changes)]
    assert stops.index(True) == 3
