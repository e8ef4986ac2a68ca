"""Remove byte strings that occur more than once in a corpus.

The classic way is a suffix array: sort all suffixes, and every pair of
neighbours that agree on ``min_bytes`` bytes marks a repeat.  Sorting one
suffix for every byte would move hundreds of times the corpus, so the suffixes
are built and resolved bucket by bucket around a *cover sample*:

* **Cover sample.**  In every window of ``min_bytes`` bytes the 40-byte string
  with the smallest hash is its sample position.  Two equal windows always
  have their sample at the same place, which is the property of a difference
  cover, at about one sampled position in 85.
* **Buckets.**  All windows with the same sample position form one run.  Runs
  with the same sample string (``core``) form a bucket; a bucket of one run
  holds no repeat and is dropped.
* **Long ties by rank.**  The whole stretch a run covers (``hull``) has a
  precomputed 64-bit rank.  Runs of equal rank repeat as a whole, however long
  they agree, without comparing bytes.
* **The rest** - runs that share a core but differ somewhere - are cut into
  blocks of sixteen windows and resolved the same way, and only blocks that
  still differ at their edges are compared window by window.

Every step counts equal keys with partial aggregation, so a string held by a
third of all documents is folded before it is shuffled, and no task ever
gathers a whole bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bytekit import SMALL_CHUNK_BYTES, RangeHash, chunks, mix, slices
from tillstar.llm.keyfilter import KeyFilter
from tillstar.llm.storage import read_table, saved

MIN_BYTES = 200
CORE_BYTES = 40
BLOCK = 16

_POSITION_BITS = np.uint64(31)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _runs(data: np.ndarray, offsets: np.ndarray, hashes: RangeHash, min_bytes: int):
    """Runs of windows with one sample position: document, first start, end of starts, sample, core."""
    core = min(CORE_BYTES, min_bytes)
    grams = hashes.every(core)
    width = min_bytes - core + 1
    none = np.zeros(0, dtype=np.int64)
    if len(grams) < width:
        return none, none, none, none, none.astype(np.uint64)
    place = np.arange(len(grams), dtype=np.uint64)
    smallest = _sliding_min((grams >> _POSITION_BITS << _POSITION_BITS) | place, width)
    sample = (smallest & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(sample))
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(sample)]
    inside = starts + min_bytes <= offsets[doc + 1]
    begins = np.ones(len(sample), dtype=bool)
    begins[1:] = (sample[1:] != sample[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]
    edges = np.append(np.flatnonzero(begins | ~inside), len(sample))
    first = np.flatnonzero(begins & inside)
    stop = edges[np.searchsorted(edges, first, side="right")]
    return doc[first], first, stop, sample[first], grams[sample[first]]


def _int64(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _runs_of(min_bytes: int):
    schema = "core long, hull long, key long, first long, stop long"

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = np.asarray(batch.column(0))
            for chunk in chunks(batch.column(1), SMALL_CHUNK_BYTES):
                hashes = RangeHash(chunk.data)
                doc, first, stop, sample, core = _runs(chunk.data, chunk.offsets, hashes, min_bytes)
                if not len(doc):
                    continue
                hull = mix(hashes(first, stop - 1 + min_bytes) + (sample - first).astype(np.uint64))
                base = chunk.offsets[doc]
                yield pa.record_batch(
                    [_int64(core), _int64(hull), _int64(keys[chunk.first + doc]),
                     _int64(first - base), _int64(stop - base)],
                    names=["core", "hull", "key", "first", "stop"])
    return emit, schema


def _blocks_of(min_bytes: int):
    """Cut the given runs of a document into blocks of windows aligned to the sample position."""
    schema = ("core long, hull long, key long, first long, stop long, wanted boolean, "
              "low int, head binary, tail binary")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = np.asarray(batch.column(0))
            asked = batch.column(2)
            for chunk in chunks(batch.column(1), SMALL_CHUNK_BYTES):
                hashes = RangeHash(chunk.data)
                doc, first, stop, sample, _ = _runs(chunk.data, chunk.offsets, hashes, min_bytes)
                wanted_by = [{r["first"]: r["wanted"] for r in asked[chunk.first + i].as_py()}
                             for i in range(len(chunk))]
                out: dict[str, list] = {k: [] for k in ("core", "hull", "key", "first", "stop", "wanted",
                                                        "low", "head", "tail")}
                for d, f, s, p in zip(doc.tolist(), first.tolist(), stop.tolist(), sample.tolist()):
                    base = int(chunk.offsets[d])
                    wanted = wanted_by[d].get(f - base)
                    if wanted is None:
                        continue
                    for block in range((p - s + 1) // BLOCK, (p - f) // BLOCK + 1):
                        # distances from window start to sample run over [near, far]
                        near, far = max(p - s + 1, block * BLOCK), min(p - f, block * BLOCK + BLOCK - 1)
                        inner = (p - block * BLOCK, p - block * BLOCK - BLOCK + 1 + min_bytes)
                        outer = (p - far, p - near + min_bytes)
                        out["core"].append((*inner, block))
                        out["hull"].append((*outer, near))
                        out["key"].append(keys[chunk.first + d])
                        out["first"].append(p - far - base)
                        out["stop"].append(p - near + 1 - base)
                        out["wanted"].append(wanted)
                        out["low"].append(near - block * BLOCK)
                        out["head"].append(chunk.data[outer[0]:inner[0]].tobytes())
                        out["tail"].append(chunk.data[inner[1]:outer[1]].tobytes())
                if not out["key"]:
                    continue
                for name in ("core", "hull"):
                    at = np.array(out[name], dtype=np.int64)
                    out[name] = _int64(mix(hashes(at[:, 0], at[:, 1]) + at[:, 2].astype(np.uint64)))
                yield pa.record_batch(
                    [out["core"], out["hull"], *(pa.array(out[k], pa.int64()) for k in ("key", "first", "stop")),
                     pa.array(out["wanted"], pa.bool_()), pa.array(out["low"], pa.int32()),
                     pa.array(out["head"], pa.binary()), pa.array(out["tail"], pa.binary())],
                    names=list(out))
    return emit, schema


def _in_shared_buckets(runs: DataFrame) -> DataFrame:
    """Runs whose core occurs again; ``whole`` where all runs of the core are equal."""
    cores = (runs.groupBy("core")
             .agg(F.count("*").alias("n"), F.min("hull").alias("low_hull"), F.max("hull").alias("high_hull"))
             .where("n > 1")
             .select("core", (F.col("low_hull") == F.col("high_hull")).alias("whole")))
    return runs.join(cores, "core")


def repeated_ranges(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Window starts whose string occurs elsewhere, as ranges ``[first, stop)`` per document key.

    ``docs`` has columns ``key`` (long) and ``text``.
    """
    emit, schema = _runs_of(min_bytes)
    runs = saved(_in_shared_buckets(docs.select("key", "text").mapInArrow(emit, schema)), "repeat-runs")

    # Of each distinct stretch in a bucket with differences one run stands for all.
    stretches = saved(runs.where("not whole").groupBy("core", "hull")
                      .agg(F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("at")), "repeat-stretches")
    equal = runs.where("not whole").join(stretches.where("n > 1").select("core", "hull"), ["core", "hull"])

    asked = saved(stretches.select("at.*", (F.col("n") == 1).alias("wanted"))
                  .groupBy("key").agg(F.collect_list(F.struct("first", "wanted")).alias("asked")), "repeat-asked")
    emit, schema = _blocks_of(min_bytes)
    holders = KeyFilter(asked, "key").keep(docs.select("key", "text"), "key")
    blocks = saved(_in_shared_buckets(holders.join(asked, "key").mapInArrow(emit, schema)), "repeat-blocks")
    sizes = blocks.where("not whole").groupBy("core", "hull").agg(F.count("*").alias("n"))
    split = blocks.where("not whole").join(sizes, ["core", "hull"])

    # Blocks that differ at the edges: a window is the common middle plus some bytes on either side.
    distance = F.explode(F.sequence(F.col("low"), F.col("low") + (F.col("stop") - F.col("first") - 1).cast("int")))
    windows = (split.select("*", distance.alias("d"))
               .withColumn("left", F.expr("substring(head, length(head) - d + 1, d)"))
               .withColumn("right", F.expr(f"substring(tail, 1, {BLOCK - 1} - d)")))
    key = ["core", "d", "left", "right"]
    # A stretch that stands for several equal ones counts once here; others matching it are repeats.
    again = windows.groupBy(*key).agg(F.count("*").alias("times")).where("times > 1").drop("times")
    single = (windows.where("wanted and n = 1").join(again, key)
              .select("key", (F.col("stop") - 1 - (F.col("d") - F.col("low"))).alias("first"))
              .withColumn("stop", F.col("first") + 1))

    ranges = ["key", "first", "stop"]
    return (runs.where("whole").select(ranges)
            .unionByName(equal.select(ranges))
            .unionByName(blocks.where("whole and wanted").select(ranges))
            .unionByName(split.where("wanted and n > 1").select(ranges))
            .unionByName(single.select(ranges)))


def _cutter(min_bytes: int, keep_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                kept, spans, at = [], [], 0
                for first, stop in sorted((r["first"], r["stop"]) for r in ranges.as_py() or ()):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], stop - 1 + min_bytes)
                    else:
                        spans.append([first, stop - 1 + min_bytes])
                for first, stop in spans:
                    kept.append(data[at:first])
                    at = stop
                left = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest(),
                             left.decode(errors="ignore") if keep_text else None))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    return cut


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, keep_text: bool = True) -> DataFrame:
    """Cut every byte covered by a ``min_bytes`` string that also starts anywhere else.

    Strings are judged on the input as UTF-8, never across documents; all
    copies go, the first included.  Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches),
    ``kept_sha256`` and ``kept_text`` (null unless ``keep_text``; a character
    cut in half is left out of it, though not of the hash).

    A null text counts as empty.  Repeated rows are copies of each other and
    lose what they share.  Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    ranges = saved(repeated_ranges(keyed, min_bytes).groupBy("key")
                   .agg(F.collect_list(F.struct("first", "stop")).alias("ranges")), "repeat-ranges")
    # Documents without a repeat need no join, so their texts are not shuffled.
    affected, cut = KeyFilter(ranges, "key"), _cutter(min_bytes, keep_text)
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, "
              "kept_sha256 string, kept_text string")
    whole = keyed.select("doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"), "key")
    return (affected.keep(keyed, "key").join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(cut, schema)
            .unionByName(affected.keep(whole, "key", present=False, then=cut, schema=schema)))


def run_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated 200-byte strings are gone."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"), keep_text=False).drop("kept_text")
