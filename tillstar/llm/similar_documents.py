"""Group documents whose word-shingle sets overlap: a grouped prefix join.

Two sets of Jaccard similarity ``t`` or more share at least one of the first
``n - ceil(t * n) + 1`` elements of either set under any fixed order.  So only
these prefixes are joined.

* The order starts with the shingles whose words are rarest in the corpus and
  ends with those that many documents hold.  Chance phrases and shared
  passages therefore stay out of prefixes.  The order decides the work only,
  never the result.
* Documents with equal sets form one class.  Classes with identical prefix and
  size form one group; groups, not documents, are joined on prefix elements.
* Pairs of groups that pass the size test are expanded to their classes.  A
  pair of classes is verified on its whole shingle sets, after two lower bounds
  on the difference have thrown out most pairs: one from parity bits, tested
  inside the join where many groups share an element, and one from counts by hash range, for very long texts.

Only connectivity is asked for, so not every pair of a large family of near
copies is verified.  First each class meets the few smallest classes with
which it shares its first prefix element; then, where an element of many
groups still spans several components, the members outside meet a few pivots;
last, groups are joined for all pairs that still lie in different components.
This step leaves out no pair, so no link between different texts is lost.

Sets and shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.bytekit import FOLDED, SMALL_CHUNK_BYTES, Chunk, RangeHash, chunks, grams, mix, slices, words
from tillstar.llm.keyfilter import KeyFilter
from tillstar.llm.storage import read_table, saved
from tillstar.operators.graph import connected_components

PIVOTS = 8
#: Elements of a class that are remembered, so that a pair which shares several is met once, not at each of them.
REMEMBERED = 32
#: Shingles to a counter, at least; a set has a power of two of counters.
PER_COUNTER = 8
#: 64-bit words of parity bits: bit i tells whether a set has an odd number of shingles that hash to i.
PARITY_WORDS = 16
#: A shingle is common if a thousandth of the documents hold it; so at most a
#: thousand times the shingles of an average document are common.
COMMON_SHARE = 0.001
#: A word is frequent if it makes up this share of all words: at most 50,000 are.
FREQUENT_SHARE = 2e-5


@dataclass
class Frequencies:
    """What is common in the corpus: shingle hashes, and word hashes with their rarity in bits."""

    shingles: np.ndarray
    words: np.ndarray
    bits: np.ndarray

    def rarity(self, word_hashes: np.ndarray) -> np.ndarray:
        rarest = int(-np.log2(FREQUENT_SHARE)) + 1
        if not len(self.words):
            return np.full(len(word_hashes), rarest, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, word_hashes), len(self.words) - 1)
        return np.where(self.words[at] == word_hashes, self.bits[at], rarest)

    def ordered(self, shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """The sorted distinct ``shingles`` of a set, rarest first."""
        order = (shingles >> np.uint64(8)) | (np.uint64(127) - np.minimum(rarity, 127).astype(np.uint64)) << np.uint64(56)
        if len(self.shingles):
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            order |= (self.shingles[at] == shingles).astype(np.uint64) << np.uint64(63)
        return shingles[np.argsort(order)]


def _hashed_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    found = words(chunk)
    return RangeHash(chunk.data, FOLDED)(found.starts, found.ends), found.bounds


def _sets(each: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingles of each document, and the word at which each begins."""
    joined = grams(each, tuple(range(size)))
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= size:
            shingles, first = np.unique(joined[start:stop - size + 1], return_index=True)
            yield shingles, first + start
        elif stop > start:
            yield grams(each[start:stop], tuple(range(stop - start))), np.array([start])
        else:
            yield joined[:0], np.zeros(0, dtype=np.int64)


def shingle_sets(chunk: Chunk, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a chunk.

    A document with fewer words than ``size`` has its whole word sequence as
    its only shingle; one without words has none.
    """
    return [shingles for shingles, _ in _sets(*_hashed_words(chunk), size)]


def _frequencies(docs: DataFrame, size: int) -> Frequencies:
    """Count over all documents; what is common overall is common in some batch, and only that is sent on."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2500):
            shingles, spoken = [], []
            for chunk in chunks(batch.column(0), SMALL_CHUNK_BYTES):
                each, bounds = _hashed_words(chunk)
                spoken.append(each)
                shingles += [s for s, _ in _sets(each, bounds, size)]
            if not spoken:
                continue
            for kind, values, least in (("shingle", shingles, max(3, COMMON_SHARE * len(batch))),
                                        ("word", spoken, FREQUENT_SHARE * sum(map(len, spoken)))):
                value, n = np.unique(np.concatenate(values), return_counts=True)
                value, n = value[n >= least], n[n >= least]
                yield pa.record_batch([pa.array([kind] * len(n), pa.string()), pa.array(value.view(np.int64)), pa.array(n)],
                                      names=["kind", "value", "n"])
            yield pa.record_batch([pa.array(["documents", "words"]), pa.array([0, 0]),
                                   pa.array([len(batch), sum(map(len, spoken))])], names=["kind", "value", "n"])

    counts = docs.select("text").mapInArrow(local, "kind string, value long, n long")
    counts = saved(counts.groupBy("kind", "value").agg(F.sum("n").alias("n")), "similar-counts")
    totals = {r.kind: r.n for r in counts.where("kind in ('documents', 'words')").collect()}
    least = F.when(F.col("kind") == "shingle", max(3.0, COMMON_SHARE * totals.get("documents", 0))).when(
        F.col("kind") == "word", FREQUENT_SHARE * totals.get("words", 0))
    common = counts.where(F.col("n") >= least).orderBy("kind", F.col("value")).toArrow().to_pydict()
    kind, value, n = (np.array(common[k]) for k in ("kind", "value", "n"))
    value = value.astype(np.int64).view(np.uint64)
    spoken = np.flatnonzero(kind == "word")
    spoken = spoken[np.argsort(value[spoken])]
    share = n[spoken].astype(float) / max(1, totals.get("words", 0))
    return Frequencies(np.sort(value[kind == "shingle"]), value[spoken], (-np.log2(share)).astype(np.int64))


def _parity(shingles: np.ndarray) -> np.ndarray:
    bits = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sketcher(size: int, threshold: float, common: Frequencies):
    schema = "doc_id {}, key long, n_shingles long, class long, family long, prefix array<long>, counters binary, parity array<long>"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2500):
            rows = []
            for chunk in chunks(batch.column(2), SMALL_CHUNK_BYTES):
                each, bounds = _hashed_words(chunk)
                rarity = np.concatenate(([0], np.cumsum(common.rarity(each))))
                for s, first in _sets(each, bounds, size):
                    n = len(s)
                    if not n:
                        rows.append((0, None, None, None, None, None))
                        continue
                    length = n - int(np.ceil(threshold * n - 1e-9)) + 1
                    # a short document's only shingle ends with its words
                    bits = rarity[np.minimum(first + size, len(each))] - rarity[first] if n > 1 else np.array([0])
                    prefix = common.ordered(s, bits)[:length]
                    whole = np.sum(mix(s + np.uint64(n)), dtype=np.uint64)
                    family = np.sum(mix(prefix ^ np.uint64(n)), dtype=np.uint64)
                    level = max(3, (n // PER_COUNTER).bit_length())
                    counts = np.bincount((s >> np.uint64(64 - level)).astype(np.int64), minlength=1 << level)
                    # 48 bits keep the join small; a chance meeting costs one more test
                    rows.append((n, int(whole.view(np.int64)), int(family.view(np.int64)),
                                 (prefix >> np.uint64(16)).astype(np.int64),
                                 np.minimum(counts, 255).astype(np.uint8).tobytes(), _parity(s)))
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), batch.column(1),
                                   *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  names=["doc_id", "key", "n_shingles", "class", "family", "prefix", "counters", "parity"])
    return sketch, schema


def _meetings(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """(element, class) for every prefix element that more than one class holds, with the number of its ``holders``."""
    families = sketches.groupBy("family").agg(F.first("prefix").alias("prefix"))
    elements = families.select("family", F.explode("prefix").alias("element"))
    shared = elements.groupBy("element").agg(F.count("*").alias("holders")).where("holders > 1")
    members = classes.select("family", "class", "n_shingles")
    within = members.groupBy("family").agg(F.count("*").alias("holders")).where("holders > 1")
    return (elements.join(shared, "element").join(members, "family").select("element", "family", "class", "n_shingles", "holders")
            .unionByName(members.join(within, "family")
                         .select(F.col("family").alias("element"), "family", "class", "n_shingles", "holders")))


def _apart(meetings: DataFrame, components: DataFrame | None) -> DataFrame:
    """Meetings with each class's component, where an element spans more than one."""
    if components is None:
        return meetings.withColumn("component", F.col("class"))
    placed = (meetings.join(components.withColumnRenamed("id", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    mixed = (placed.groupBy("element").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("element"))
    return placed.join(mixed, "element")


def _alike(percent: int) -> str:
    """Sizes allow the similarity."""
    return f"100 * n_shingles >= {percent} * n_b and 100 * n_b >= {percent} * n_shingles"


def _near(percent: int) -> str:
    """No more parity bits differ than shingles may: each that differs stands for a shingle that only one set has."""
    differing = " + ".join(f"bit_count(parity[{i}] ^ parity_b[{i}])" for i in range(PARITY_WORDS))
    return f"{100 + percent} * ({differing}) <= {100 - percent} * (n_shingles + n_b)"


def _pivot_pairs(meetings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs in different components of any class and one of the smallest with which it shares an element."""
    meetings = meetings.join(classes.select("class", "parity"), "class")
    rank = F.row_number().over(Window.partitionBy("element").orderBy("b"))
    other = (meetings.select("element", F.col("class").alias("b"), F.col("component").alias("component_b"),
                             F.col("n_shingles").alias("n_b"), F.col("parity").alias("parity_b"))
             .withColumn("rank", rank).where(F.col("rank") <= PIVOTS).drop("rank"))
    found = (meetings.withColumnRenamed("class", "a").join(other, "element")
             .where("component <> component_b").where(_alike(percent)).where(_near(percent)))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _group_pairs(meetings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes in different components that share an element and may be similar enough.

    Groups are joined, not classes: a pair of groups stands for all pairs of
    their classes, is left to the smallest element that both remember, and is
    expanded only if sizes are alike and the two span several components.
    An element of many groups has pairs by the square of their number, so there
    groups of one class bring its parity bits and few pairs leave the join.
    """
    members = saved(meetings.select("family", "class", "component").distinct()
                    .join(classes.select("class", "n_shingles", "parity"), "class"), "similar-members")
    alone = members.groupBy("family").agg(F.count("*").alias("n"), F.first("parity").alias("parity")).where("n = 1").drop("n")
    groups = meetings.groupBy("family", "element").agg(
        F.first("n_shingles").alias("n_shingles"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.first("holders").alias("holders"))
    smallest = F.slice(F.sort_array(F.collect_set("element")), 1, REMEMBERED)
    groups = (groups.join(groups.groupBy("family").agg(smallest.alias("smallest")).join(alone, "family", "left"), "family")
              .withColumn("earlier", F.filter("smallest", lambda e: e < F.col("element")))
              .withColumn("parity", F.when(F.col("holders") > PIVOTS, F.col("parity"))).drop("smallest", "holders"))
    other = groups.select("element", F.col("family").alias("family_b"), F.col("n_shingles").alias("n_b"),
                          F.col("low").alias("low_b"), F.col("high").alias("high_b"), F.col("earlier").alias("earlier_b"),
                          F.col("parity").alias("parity_b"))
    between = (groups.join(other, "element").where("family < family_b").where(_alike(percent))
               .where("least(low, low_b) < greatest(high, high_b) and not arrays_overlap(earlier, earlier_b)")
               .where(f"parity is null or parity_b is null or {_near(percent)}")
               .select("family", "family_b"))
    within = groups.where("low < high").select("family", F.col("family").alias("family_b"))
    others = members.select(F.col("family").alias("family_b"), F.col("class").alias("b"), F.col("component").alias("component_b"),
                            F.col("n_shingles").alias("n_b"), F.col("parity").alias("parity_b"))
    found = (between.unionByName(within).distinct()
             .join(members.withColumnRenamed("class", "a"), "family").join(others, "family_b")
             .where("component <> component_b and (family <> family_b or a < b)").where(_near(percent)))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _close_enough(threshold: float):
    """Keep pairs whose counters allow the similarity: sets differ by no less than their counts do."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n_a, n_b = (np.asarray(batch.column(i)) for i in (2, 3))
            ok = np.minimum(n_a, n_b) >= threshold * np.maximum(n_a, n_b) - 1e-6
            counters = [batch.column(i) for i in (4, 5)]
            sizes = np.stack([np.asarray(pc.binary_length(c)) for c in counters], axis=1)
            for pair in np.unique(sizes[ok], axis=0):
                rows = np.flatnonzero(ok & (sizes == pair).all(axis=1))
                a, b = (np.frombuffer(b"".join(c.take(pa.array(rows)).to_pylist()), np.uint8)
                        .reshape(len(rows), pair.min(), -1).astype(np.int32).sum(axis=2) for c in counters)
                apart = np.abs(a - b).sum(axis=1)
                ok[rows] = apart * (1 + threshold) <= (1 - threshold) * (n_a[rows] + n_b[rows]) + 1e-6
            yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))
    return keep


def _linked(size: int, percent: int):
    """Keep pairs of texts whose shingle sets reach the similarity."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            sides = [[s for chunk in chunks(batch.column(i), SMALL_CHUNK_BYTES) for s in shingle_sets(chunk, size)]
                     for i in (2, 3)]
            ok = []
            for a, b in zip(*sides):
                both = len(np.intersect1d(a, b, assume_unique=True))
                ok.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))
    return keep


def _verified(pairs: DataFrame, classes: DataFrame, keyed: DataFrame, size: int, percent: int) -> DataFrame:
    def side(name: str, table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.col("class").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    likely = saved(pairs.join(side("a", classes, "n_shingles", "counters"), "a")
                   .join(side("b", classes, "n_shingles", "counters"), "b")
                   .select("a", "b", "n_shingles_a", "n_shingles_b", "counters_a", "counters_b")
                   .mapInArrow(_close_enough(percent / 100), "a long, b long"), "similar-likely")
    # The whole text of each class in these pairs, from one of its copies.
    ends = likely.select(F.col("a").alias("class")).union(likely.select("b")).distinct()
    wanted = ends.join(classes.select("class", "key"), "class")
    texts = saved(KeyFilter(wanted, "key").keep(keyed, "key").join(wanted, "key").select("class", "text"),
                  "similar-texts")
    return (likely.join(side("b", texts, "text"), "b").join(side("a", texts, "text"), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(_linked(size, percent), "a long, b long"))


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    return connected_components(ends, edges)


def _located(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id``, ``key`` (a hash of id and text), ``n_shingles`` and ``component`` of every row; null without shingles."""
    common = _frequencies(docs, shingle_words)
    sketch, schema = _sketcher(shingle_words, percent / 100, common)
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    sketches = saved(keyed.mapInArrow(sketch, schema.format(dict(docs.dtypes)["doc_id"])),
                     "similar-sketches")
    filled = sketches.where("class is not null")
    classes = saved(filled.groupBy("class").agg(*(F.first(c).alias(c) for c in ("family", "n_shingles", "counters", "parity")),
                                                F.min("key").alias("key")), "similar-classes")
    meetings = saved(_meetings(filled, classes), "similar-meetings")

    copies = keyed.select("key", "text")
    first = meetings.groupBy("class", "n_shingles").agg(F.min("element").alias("element"))
    links = saved(_verified(_pivot_pairs(_apart(first, None), classes, percent), classes, copies, shingle_words, percent),
                  "similar-links")
    # Where few groups meet, the last search compares no more pairs than pivots would.
    for pairs, where in ((_pivot_pairs, meetings.where(F.col("holders") > PIVOTS)), (_group_pairs, meetings)):
        apart = saved(_apart(where, _components(links)), "similar-apart")
        more = saved(_verified(pairs(apart, classes, percent), classes, copies, shingle_words, percent), "similar-links")
        links = links.unionByName(more)

    placed = classes.select("class").join(_components(links).withColumnRenamed("id", "class"), "class", "left")
    placed = placed.select("class", F.coalesce("component", "class").alias("component"))
    return sketches.join(placed, "class", "left").select("doc_id", "key", "n_shingles", "component")


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles (A-Z in lower case, words split at ASCII
    white space) is ``percent`` hundredths or more.  ``component_id`` is the
    smallest ``doc_id`` that links reach, itself included.  A document without
    words or with a null text has no shingles and is its own component.  A
    null ``doc_id`` takes part like any other and is never the smallest unless
    it is alone.  Other columns are ignored.
    """
    located = _located(docs, shingle_words, percent)
    smallest = (located.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return (located.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the one with the smallest ``doc_id`` stays.

    Of repeated rows one stays.  Rows that share a ``doc_id`` but not their
    text are different documents.  Documents without words and rows with a
    null ``doc_id``, which nothing could name, all stay.
    """
    located = saved(_located(docs, shingle_words, percent).where("component is not null and doc_id is not null"), "similar-located")
    stays = located.groupBy("component").agg(F.min(F.struct("doc_id", "key")).alias("stays"))
    extra = saved(located.join(stays, "component").where("key <> stays.key").select("key").distinct(), "similar-extra")
    again = saved(located.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "similar-again")

    def in_table(keys: DataFrame) -> Column:
        return F.xxhash64(docs["doc_id"], docs["text"]) == keys["key"]

    gone = extra.unionByName(again)
    once = again.join(extra, "key", "left_anti")
    return (docs.join(gone, in_table(gone), "left_anti")
            .unionByName(docs.join(once, in_table(once), "left_semi").dropDuplicates(["doc_id", "text"])))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85)
