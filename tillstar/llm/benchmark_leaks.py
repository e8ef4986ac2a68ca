"""Find benchmark passages in training texts, also with some words replaced.

Spaced seeds: a mask hashes some of the words in a short span and ignores the
rest, so a replaced word in an ignored place does not hide the passage.  The
hashes of the test items are joined with those of the documents; around each
hit the two texts are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bytekit import ALNUM, FOLDED, RangeHash, chunks, grams, slices, words
from tillstar.llm.storage import read_table

#: Words that each mask looks at, counted from its first.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 6, 7), (0, 1, 4, 6, 9))
#: Items of fewer words than this have masks of their own, as a replaced word would hide them from those above.
SHORT_WORDS = 12
SHORT_MASKS = ((0, 1, 2), (0, 1, 3))
#: Items of one or two words are found only as they stand.
WHOLE_MASKS = {1: ((0,),), 2: ((0, 1),)}
#: A leak agrees in this share of this many neighbouring words, or of the whole item if it is shorter.
WINDOW_WORDS = 20
SAME_SHARE = 0.8
#: Test items are searched for in blocks of so many bytes of text, so each block's hashes stay small.
BLOCK_BYTES = 8 << 20


def _hashed(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for chunk in chunks(texts):
        found = words(chunk, ALNUM)
        each = RangeHash(chunk.data, FOLDED)(found.starts, found.ends)
        out += [each[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    return out


def _masks(n_words: int) -> tuple[tuple[int, ...], ...]:
    return WHOLE_MASKS.get(n_words, SHORT_MASKS if n_words < SHORT_WORDS else MASKS)


def _seeds(items: list[np.ndarray]) -> list[tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]]:
    """Each mask that fits an item, with the sorted hashes of its items, item number and word."""
    seeds = []
    for mask in (*MASKS, *SHORT_MASKS, *WHOLE_MASKS[2], *WHOLE_MASKS[1]):
        each = [grams(item if mask in _masks(len(item)) else item[:0], mask) for item in items]
        hashes = np.concatenate([*each, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(each)), [len(e) for e in each])
        word = np.concatenate([*(np.arange(len(e)) for e in each), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        if len(hashes):
            seeds.append((mask, hashes[order], item[order], word[order]))
    return seeds


def _overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The part of ``doc`` that agrees with ``item`` laid ``shift`` words into it: first word, end, words equal."""
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    width = min(WINDOW_WORDS, len(item))
    if high - low < width:
        return None
    same = doc[low + shift:high + shift] == item[low:high]
    count = np.concatenate(([0], np.cumsum(same)))
    good = np.flatnonzero(count[width:] - count[:-width] >= SAME_SHARE * width)
    if not len(good):
        return None
    first, end = int(good[0]), int(good[-1]) + width
    return low + shift + first, low + shift + end, int(count[end] - count[first])


def _searcher(item_ids: list, items: list[np.ndarray]):
    seeds = _seeds(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for row, doc in enumerate(_hashed(batch.column(1))):
                places = set()
                for mask, hashes, item, word in seeds:
                    here = grams(doc, mask)
                    left = np.searchsorted(hashes, here)
                    hit = np.flatnonzero((left < len(hashes)) & (hashes[np.minimum(left, len(hashes) - 1)] == here))
                    for at in hit:
                        for k in range(left[at], np.searchsorted(hashes, here[at], side="right")):
                            places.add((int(item[k]), int(at - word[k])))
                best: dict[int, tuple[int, int, int]] = {}
                for item_no, shift in sorted(places):
                    part = _overlap(doc, items[item_no], shift)
                    if part and part[2] > best.get(item_no, (0, 0, 0))[2]:
                        best[item_no] = part
                found += [(row, item_ids[i], *part) for i, part in best.items()]
            columns = list(zip(*found)) if found else [[]] * 5
            yield pa.record_batch([batch.column(0).take(pa.array(columns[0], pa.int64())),
                                   *(pa.array(c, pa.int64()) for c in columns[1:])],
                                  names=["doc_id", "item_id", "first_word", "end_word", "same_words"])
    return search


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The test items in blocks of bounded size."""
    sized = benchmark.select("item_id", "text").where("text is not null")
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // BLOCK_BYTES + 1
    for block in range(count):
        table = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow().combine_chunks()
        if table.num_rows:
            texts = table.column(1).chunk(0)
            yield table.column(0).to_pylist(), _hashed(texts)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``doc_id``, ``item_id``, and the best agreeing stretch of the document as
    ``first_word``, ``end_word`` (exclusive) and ``same_words``.  Words are
    runs of letters and digits with A-Z in lower case.  An item of one or
    two words counts wherever it stands unchanged.  A null item and a null text
    hold nothing; repeated rows each give their own rows; other columns are
    ignored.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id long, first_word long, end_word long, same_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, items in _item_blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(_searcher(ids, items), schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 3) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of ``min_words`` or more, with all their columns.

    A shorter item is a phrase that clean texts use as well: by default, items
    of one or two words cost no document its place.  Rows with a null text stay.
    """
    at = docs.columns.index("text")
    for ids, items in _item_blocks(benchmark):
        long_enough = [(i, item) for i, item in zip(ids, items) if len(item) >= min_words]
        if not long_enough:
            continue
        search = _searcher(*map(list, zip(*long_enough)))

        def keep(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = pa.record_batch([pa.array(range(batch.num_rows), pa.int64()), batch.column(at)], names=["i", "t"])
                leaking = {i for out in search([rows]) for i in out.column(0).to_pylist()}
                yield batch.filter(pa.array([i not in leaking for i in range(batch.num_rows)], pa.bool_()))
        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
