"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest

from tillstar.llm import hard_negatives as module
from tillstar.llm.hard_negatives import hard_negatives, run_hard_negatives, whole_vectors


def expected(rows, anchors):
    """Every anchor scored against all rows, in plain Python."""
    found = set()
    for anchor_id, label, vector in anchors:
        scored = sorted(((-sum(x * y for x, y in zip(vector, other)), i, mark) for i, mark, other in rows if i != anchor_id))
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-s, i) for s, i, mark in scored if mark != label and -30 * positive <= -100 * s <= -90 * positive]
            found |= {(anchor_id, positive_id, rank, i, -positive, s) for rank, (s, i) in enumerate(fits[:10], 1)}
    return found


@pytest.mark.parametrize("kind", ["random", "clustered", "ties"])
def test_same_as_comparing_all(spark, monkeypatch, kind):
    monkeypatch.setattr(module, "SMALL_SHARD_ROWS", 200)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 10)
    monkeypatch.setattr(module, "CELL_ROWS", 5)
    dice = np.random.default_rng(4)
    vectors = dice.normal(size=(900, 6))
    if kind == "clustered":
        vectors = vectors * 0.2 + dice.normal(size=(9, 6))[dice.integers(0, 9, 900)]
    vectors = (vectors * (1 if kind == "ties" else 100)).astype(int).tolist()
    rows = [(i, int(dice.integers(0, 3)), v) for i, v in enumerate(vectors)]
    rows[5:300] = [(i, i % 2, vectors[5]) for i in range(5, 300)]  # one vector a third of the time
    anchors = rows[::30]
    schema = "vec_id long, label int, vector array<long>"
    odd = spark.createDataFrame([(9000, None, [1] * 6), (9001, 1, None), (9002, 1, [None] * 6)], schema)
    table = spark.createDataFrame(rows, schema).unionByName(odd).selectExpr("*", "1 as shard", "2 as score")
    got = [tuple(r) for r in hard_negatives(table, spark.createDataFrame(anchors, schema)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, anchors)


def test_odd_vectors_and_empty_tables(spark):
    nan, far = float("nan"), float("inf")
    table = spark.createDataFrame([(1, [0.5, -0.001], 1), (2, [nan, 0.0], 1), (3, [far, 0.0], 1), (4, [None, 0.0], 1), (5, None, 1),
                                   (6, [0.0, 0.0], None)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in whole_vectors(table).collect()] == [(1, 1, [128, -1])]
    assert hard_negatives(whole_vectors(table), whole_vectors(table)).count() == 0
    assert hard_negatives(whole_vectors(table).limit(0), whole_vectors(table)).count() == 0


def test_vectors_of_a_folder(spark, small_dir):
    kept = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.vector)
            for r in whole_vectors(spark.read.parquet(f"{small_dir}/embeddings.parquet")).collect()]
    got = [tuple(r) for r in run_hard_negatives(spark, small_dir).collect()]
    assert set(got) == expected(kept, [r for r in kept if r[0] % 100 == 0]) and len(got) == len(set(got))
