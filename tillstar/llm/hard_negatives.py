"""Mine hard negatives: rows of other labels that score close to an anchor's positives.

Every task searches one shard of the rows through an inverted multi-index.  The
vectors are halved, and a small codebook for each half divides the shard into
cells.  A cell's rows score no more than the sum of two bounds, one for each
half: the score of the codeword plus the codeword's radius times the length of
the anchor's half.  A heap yields cells in the order of that sum, so the search
ends as soon as no cell left could change any of the windows asked for.

Anchors grow with the rows.  Both are therefore divided, and each block of
anchors meets each shard in a task of its own; only the best few rows of a
window leave the task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import read_table, saved

#: Rows that one task searches, and anchors that it searches for, at most (but for chance).
SHARD_ROWS = 1 << 17
BLOCK_ANCHORS = 1 << 16
#: With fewer rows, shards are smaller to keep all cores busy, down to this size.
SMALL_SHARD_ROWS = 4096
#: Rows to a cell on average, and rounds in which codewords are fitted.
CELL_ROWS = 64
FITTING_ROUNDS = 5
#: Codewords are fitted on this many rows of a shard; all rows are indexed.
FITTING_ROWS = 4096


@dataclass
class Wanted:
    """The best ``size`` rows with scores from ``low`` to ``high`` and the anchor's own label or any other."""

    low: float
    high: float
    size: int
    own_label: bool


def _codebook(vectors: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords, the codeword of each vector, and how far the vectors of each codeword lie from it at most."""
    sample = vectors[:: -(-len(vectors) // FITTING_ROWS)]
    centres = sample[np.linspace(0, len(sample) - 1, words).astype(int)]

    def nearest(points: np.ndarray) -> np.ndarray:
        return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)

    for _ in range(FITTING_ROUNDS):
        of, sizes = nearest(sample), np.zeros(words)
        np.add.at(sizes, of, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    of = nearest(vectors)
    radii = np.zeros(words)
    np.maximum.at(radii, of, np.sqrt(((vectors - centres[of]) ** 2).sum(axis=1)))
    return centres, of, radii


class MultiIndex:
    """An inverted multi-index of some rows; ``vectors`` hold integers, which keeps scores exact."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self._half = vectors.shape[1] // 2
        words = max(1, int(np.sqrt(len(vectors) / CELL_ROWS)))
        self._books = [_codebook(half, words) for half in (vectors[:, :self._half], vectors[:, self._half:])]
        cells = self._books[0][1] * words + self._books[1][1]
        order = np.lexsort((ids, cells))
        self._ids, self._labels, self._vectors = ids[order], labels[order], vectors[order]
        self._edges = np.searchsorted(cells[order], np.arange(words * words + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that hold rows, each with a bound on their scores, highest bound first."""
        bounds, orders = [], []
        for half, (centres, _, radii) in zip((anchor[:self._half], anchor[self._half:]), self._books):
            bound = centres @ half + radii * np.sqrt(half @ half)
            orders.append(np.argsort(-bound))
            bounds.append(bound[orders[-1]].tolist())
        words = len(bounds[0])
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            # Each pair of places is reached from one other pair only.
            if j + 1 < words:
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < words:
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            cell = int(orders[0][i]) * words + int(orders[1][j])
            if self._edges[cell] < self._edges[cell + 1]:
                yield -bound, slice(self._edges[cell], self._edges[cell + 1])

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, wanted: list[Wanted]) -> list[list[tuple[int, int]]]:
        """For each window its best rows here, as (score, id): higher scores first, then smaller ids."""
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        open_windows = list(range(len(wanted)))
        for bound, cell in self.cells(anchor):
            # Scores are integers, so half a point allows for rounding in the bound.
            open_windows = [w for w in open_windows if bound + 0.5 >= wanted[w].low
                            and (len(best[w]) < wanted[w].size or bound + 0.5 >= best[w][-1][0])]
            if not open_windows:
                break
            scores = self._vectors[cell] @ anchor
            own = self._labels[cell] == label
            for w in open_windows:
                window = wanted[w]
                low = max(window.low, best[w][-1][0]) if len(best[w]) == window.size else window.low
                fits = (scores >= low) & (scores <= window.high) & (own == window.own_label)
                if window.own_label:
                    fits &= self._ids[cell] != anchor_id
                at = np.flatnonzero(fits)
                if len(at) > window.size:  # rows of a cell are in the order of their ids
                    at = at[np.argsort(-scores[at], kind="stable")[:window.size]]
                if len(at):
                    new = zip(scores[at].astype(np.int64).tolist(), self._ids[cell][at].tolist())
                    best[w] = sorted([*best[w], *new], key=lambda row: (-row[0], row[1]))[:window.size]
        return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of one shard for every window of one block of anchors."""
    found: list[tuple[int, int, int, int]] = []
    if anchors.num_rows and rows.num_rows:
        index = MultiIndex(*(rows[c].to_numpy() for c in ("vec_id", "label")), _matrix(rows["vector"]))
        for anchor_id, label, vector, windows in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                                     _matrix(anchors["vector"]), anchors["windows"].to_pylist()):
            wanted = [Wanted(w["low"], w["high"], w["size"], w["own_label"]) for w in windows]
            for window, best in zip(windows, index.search(anchor_id, label, vector, wanted)):
                found += [(anchor_id, window["window"], row_id, score) for score, row_id in best]
    columns = list(zip(*found)) if found else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "window", "found_id", "score"])


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _best(anchors: DataFrame, rows: DataFrame, shards: int, blocks: int, size: int) -> DataFrame:
    """The best ``size`` rows of every window over all shards, with their ``rank`` from 1."""
    tasks = shards * blocks
    # Every pair of a block and a shard is one group; a given number of partitions is not merged again.
    asking = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
              .withColumn("shard", _each(shards)).repartition(tasks, "shard", "block"))
    asked = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
             .withColumn("block", _each(blocks)).repartition(tasks, "shard", "block"))
    found = (asking.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(_search, "anchor_id long, window long, found_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _window(number: Column, low: Column, high: Column, size: int, own_label: bool) -> Column:
    return F.struct(number.cast("long").alias("window"), low.cast("double").alias("low"), high.cast("double").alias("high"),
                    F.lit(size).alias("size"), F.lit(own_label).alias("own_label"))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a window below it.

    Both tables have ``vec_id`` (unique), ``label`` and ``vector``, an array of
    integers of one length; a row's score is its inner product with the anchor
    and must stay under 2**53.  An anchor's positives are the ``positives``
    rows of its label, itself left out, that score highest; negatives score
    from ``low_percent`` to ``high_percent`` hundredths of the positive.  Ties
    go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Anchors without positives, and
    positives without negatives, have no rows.  Rows with a null take no part.
    Other columns are ignored.
    """
    rows, anchors = (saved(t.select("vec_id", "label", "vector").where(
        "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"), name)
        for t, name in ((rows, "negatives-rows"), (anchors, "negatives-anchors")))
    n_rows, n_anchors = rows.count(), anchors.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-n_rows // SHARD_ROWS), min(cores, n_rows // SMALL_SHARD_ROWS))
    blocks = max(1, -(-n_anchors // BLOCK_ANCHORS))

    anything = _window(F.lit(0), F.lit("-Infinity"), F.lit("Infinity"), positives, True)
    best = saved(_best(anchors.withColumn("windows", F.array(anything)), rows, shards, blocks, positives)
                 .select("anchor_id", F.col("rank").alias("window"), F.col("found_id").alias("positive_id"),
                         F.col("score").alias("positive_score")), "negatives-positives")
    below = _window(F.col("window"), F.ceil(F.col("positive_score") * low_percent / F.lit(100)),
                    F.floor(F.col("positive_score") * high_percent / F.lit(100)), negatives, False)
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(below).alias("windows"))
    found = _best(anchors.join(windows, "vec_id"), rows, shards, blocks, negatives)
    return (found.join(best, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: the components times ``scale``, rounded down.

    Rows with a null label, a null vector, or a component that is null or not finite are left out.
    """
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('Infinity'))"
    return (embeddings.where("label is not null and embedding is not null").where(finite)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where every seventh carries a wrong label."""
    rows = whole_vectors(read_table(spark, data_dir, "embeddings"))
    rows = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))
