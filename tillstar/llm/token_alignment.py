"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into bytes strings.  Places where both cut at once
divide it into groups, the smallest stretches that both can express in whole
tokens.  Two tokens are linked where their bytes overlap.

A very long text is divided into byte ranges that different tasks align.  The
tokens that end in a range make a *fragment*: those up to the first common cut
(still open, as their group may begin earlier), closed groups, and those after
the last common cut (open as well).  Joining two neighbouring fragments closes
the group between them.  This is associative, so fragments are joined in a
tree, some neighbours at a time, until one is left for each text.

Neither tokenizer joins the end of a word with a space after it.  Texts are
therefore tokenised word by word, and the tokens of a word are remembered.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstar.llm.bytekit import slices
from tillstar.llm.storage import read_table, saved

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

#: Longer texts are divided into ranges of about this many characters.
RANGE_CHARS = 1 << 16
#: Neighbouring fragments joined by one task at a time.
FAN_IN = 8
REMEMBERED_LENGTH = 64
REMEMBERED_WORDS = 1 << 17
#: Linked pairs of ids that make up this share of all links are looked up from memory: at most 131,072 are.
FREQUENT_SHARE = 1 / (1 << 17)

#: A word with the white space before it, from one break to the next: a break is a space after any other character
#: than white space.
_WORD = re.compile(r"(?=.)\s*\S*(?:[^\S ]\s*\S*)*", re.DOTALL)

Tokens = tuple[tuple[int, ...], tuple[int, ...]]
_NONE: Tokens = ((), ())


def _rendered(tokens: Tokens) -> str:
    return "|".join(",".join(map(str, side)) for side in tokens)


def _together(one: Tokens, two: Tokens) -> Tokens:
    return one[0] + two[0], one[1] + two[1]


@dataclass
class Fragment:
    """What is known of the groups in a stretch of text.

    ``groups`` is null if the stretch has no common cut; then all its tokens are in ``head``.
    """

    head: Tokens = _NONE
    groups: str | None = None
    tail: Tokens = _NONE

    def __add__(self, after: Fragment) -> Fragment:
        if self.groups is None:
            return Fragment(_together(self.head, after.head), after.groups, after.tail)
        between = _together(self.tail, after.head)
        if after.groups is None:
            return Fragment(self.head, self.groups, between)
        closed = [self.groups, _rendered(between) if between != _NONE else "", after.groups]
        return Fragment(self.head, ";".join(filter(None, closed)), after.tail)

    def whole(self) -> str:
        """All groups of a complete text."""
        return ";".join(filter(None, [_rendered(self.head) if self.head != _NONE else "", self.groups]))


@dataclass
class Stretch:
    """Fragment and counts of the tokens that end in a stretch of text.

    ``links`` are the linked pairs of ids, ``a << 32 | b``, each once, and ``times`` how often they occur.
    ``same`` tells whether both tokenizers give back the text.
    """

    fragment: Fragment = field(default_factory=Fragment)
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    same: bool = True


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, all other bytes in turn for the characters from 256.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Vocabulary:
    """Bytes of every id, and ids as text followed by each separator."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = tokens
        size = max(tokens) + 1
        self.lengths = np.array([len(tokens.get(i, b"")) for i in range(size)])
        self.size = size
        self.text = [f"{i}{mark}" for mark in ",|;" for i in range(size)]

    def joined(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


#: Stands for the tokens of a word that a tokenizer changes.
_CHANGED = np.int32(-1).tobytes()


class Aligner:
    """Two tokenizers and the tokens of the words seen so far."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self._a = Tokenizer.from_str(byte_level.decode())
        self._a.encode_special_tokens = True
        alphabet = _byte_alphabet()
        self._from_a = _Vocabulary({i: bytes(map(alphabet.get, token)) if set(token) <= alphabet.keys() else b""
                                    for token, i in json.loads(byte_level)["model"]["vocab"].items()})
        self._b = b = SentencePieceProcessor(model_proto=pieces)
        self._from_b = _Vocabulary({i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i)
                                    else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.vocab_size())})
        # Tokens of each word as 32-bit integers, which take far less room than lists.
        self._words_a: dict[str, bytes] = {}
        self._words_b: dict[str, bytes] = {}

    def tokens(self, word: str) -> tuple[list[int], list[int]]:
        """Token ids of a word with the space before it; the second tokenizer adds that space itself."""
        return (self._a.encode(word, add_special_tokens=False).ids,
                self._b.encode(word[1:]) if word != " " else [self._b.piece_to_id("▁")])

    def _learn(self, words: list[str]) -> None:
        """Tokenise new words, most of them in one go: no token reaches from one word into the next."""
        plain = [w for w in words if not w[-1].isspace() and "▁" not in w]
        text = "".join(plain)
        data = text.encode()
        a = self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids if text else []
        b = self._b.encode([w[1:] for w in plain], num_threads=1)
        if self._from_a.joined(a) == data == self._from_b.joined(chain.from_iterable(b)):
            ids = np.array(a, np.int32)
            stops = np.searchsorted(np.cumsum(self._from_a.lengths[ids]), np.cumsum([len(w.encode()) for w in plain])) + 1
            for word, start, stop, pieces in zip(plain, [0, *stops.tolist()], stops.tolist(), b):
                self._words_a[word], self._words_b[word] = ids[start:stop].tobytes(), array("i", pieces).tobytes()
            words = set(words).difference(plain)
        for word in words:
            a, b = self.tokens(word)
            same = self._from_a.joined(a) == self._from_b.joined(b) == word.encode()
            self._words_a[word] = array("i", a).tobytes() if same else _CHANGED
            self._words_b[word] = array("i", b).tobytes() if same else _CHANGED

    def align(self, texts: list[str | None], low: list[int], high: list[int | None]) -> list[Stretch]:
        """For each text its tokens that end after byte ``low`` and not after byte ``high``.

        A text starts with a space and at a break; ``low`` lies in its first word and ``high`` in its last.
        """
        words = [_WORD.findall(text or "") for text in texts]
        new = list(set().union(*words).difference(self._words_a))
        self._learn(new)
        found = [self._aligned(*(np.frombuffer(b"".join(map(known.__getitem__, each)), np.int32)
                                 for known in (self._words_a, self._words_b)), *bounds)
                 for each, *bounds in zip(words, low, high)]
        full = len(self._words_a) > REMEMBERED_WORDS
        for word in new:
            if full or len(word) > REMEMBERED_LENGTH:
                del self._words_a[word], self._words_b[word]
        return found

    def _aligned(self, a: np.ndarray, b: np.ndarray, low: int, high: int | None) -> Stretch:
        if not len(a):
            return Stretch()
        if a.min() < 0:
            return Stretch(same=False)
        a_ends, b_ends = np.cumsum(self._from_a.lengths[a]), np.cumsum(self._from_b.lengths[b])
        high = int(a_ends[-1]) if high is None else high
        ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True) & (ends > low) & (ends <= high)]
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links, times = np.unique(a[at_a].astype(np.int64) << 32 | b[at_b], return_counts=True)
        cuts = ends[(a_ends[at_a] == ends) & (b_ends[at_b] == ends)]

        inside_a, inside_b = (slice(*np.searchsorted(e, (low, high), "right")) for e in (a_ends, b_ends))
        a, b, a_ends, b_ends = a[inside_a], b[inside_b], a_ends[inside_a], b_ends[inside_b]
        first = 1 if low else 0  # the first group may have begun earlier
        if len(cuts):
            head, tail = (cuts[0] if low else 0), cuts[-1]
            h, t = (np.searchsorted(e, (head, tail), "right") for e in (a_ends, b_ends))
            fragment = Fragment((tuple(a[:h[0]].tolist()), tuple(b[:t[0]].tolist())),
                                self._text(a[h[0]:h[1]], b[t[0]:t[1]], *(np.searchsorted(cuts[first:], e) for e in
                                                                        (a_ends[h[0]:h[1]], b_ends[t[0]:t[1]]))),
                                (tuple(a[h[1]:].tolist()), tuple(b[t[1]:].tolist())))
        else:
            fragment = Fragment((tuple(a.tolist()), tuple(b.tolist())))
        return Stretch(fragment, len(a), len(b), len(cuts), links, times)

    def _text(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
        """The groups as text: after the last token of a side comes ``|`` or ``;``, after others a comma."""
        if not len(a):
            return ""
        order = np.argsort(np.concatenate((group_a * 2, group_b * 2 + 1)), kind="stable")
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        size = len(self._from_a.text)
        code = np.concatenate((a + self._from_a.size * last_a, b + self._from_b.size * 2 * last_b + size))[order]
        return "".join(map(self._marked.__getitem__, code.tolist()))[:-1]

    @cached_property
    def _marked(self) -> list[str]:
        return self._from_a.text + self._from_b.text


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def ranges(text: str, size: int = RANGE_CHARS) -> Iterator[tuple[str, int, int | None]]:
    """Divide a text into ranges: each with the whole words around it, and the range in bytes of these.

    A range ends wherever ``size`` tells, within a word or not.  Where no break is near, it goes on to the next
    multiple of ``size``.
    """
    def breaks(at: int) -> tuple[int, int] | None:
        before = after = at
        while before and not (text[before] == " " and not text[before - 1].isspace()):
            before -= 1
            if at - before > size // 4:
                return None
        while after < len(text) and not (text[after] == " " and not text[after - 1].isspace() and after > before):
            after += 1
            if after - at > size // 4:
                return None
        return before, after

    start, low = 0, 0
    for at in range(size, len(text), size):
        around = breaks(at)
        if around:
            before, after = around
            yield text[start:after], low, len(text[start:at].encode())
            start, low = before, len(text[before:at].encode())
    yield text[start:], low, None


_FRAGMENT = ("n_a long, n_b long, n_groups long, n_links long, head_a array<int>, head_b array<int>, groups string, "
             "tail_a array<int>, tail_b array<int>, same boolean, links array<struct<a: int, b: int, n: int>>")


def _link_lists(stretches: list[Stretch]) -> pa.Array:
    ends = np.cumsum([0, *(len(s.links) for s in stretches)]).astype(np.int32)
    pairs = np.concatenate([np.zeros(0, np.int64), *(s.links for s in stretches)])
    times = np.concatenate([np.zeros(0, np.int64), *(s.times for s in stretches)])
    fields = [pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, times)]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, names=["a", "b", "n"]))


def _columns(stretches: list[Stretch]) -> list[pa.Array]:
    fragments = [s.fragment for s in stretches]
    return [*(pa.array([getattr(s, n) for s in stretches], pa.int64()) for n in ("n_a", "n_b", "n_groups")),
            pa.array([int(s.times.sum()) for s in stretches], pa.int64()),
            *(pa.array([f.head[i] for f in fragments], pa.list_(pa.int32())) for i in (0, 1)),
            pa.array([f.groups for f in fragments], pa.string()),
            *(pa.array([f.tail[i] for f in fragments], pa.list_(pa.int32())) for i in (0, 1)),
            pa.array([s.same for s in stretches], pa.bool_()), _link_lists(stretches)]


_FRAGMENT_NAMES = [part.split()[0] for part in re.sub("<.*?>+", "", _FRAGMENT).split(", ")]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "row", "part", "parts", "text", "low", "high"]
    for batch in slices(batches, 1):
        found = list(ranges(batch.column(2)[0].as_py()))
        texts, low, high = zip(*found)
        for i in range(len(found)):
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([i], pa.int32()), pa.array([len(found)], pa.int32()),
                                   *(pa.array([x[i]], t) for x, t in ((texts, pa.string()), (low, pa.int64()), (high, pa.int64())))],
                                  names=names)


def _joiner(doc_type: pa.DataType):
    def join(table: pa.Table) -> pa.Table:
        """Join neighbouring fragments of one text."""
        table = table.sort_by("part").combine_chunks()
        rows = table.drop_columns(["links", "doc_id"]).to_pylist()
        fragment = reduce(Fragment.__add__, [Fragment((tuple(r["head_a"]), tuple(r["head_b"])), r["groups"],
                                                      (tuple(r["tail_a"]), tuple(r["tail_b"]))) for r in rows])
        links = pa.concat_arrays(table["links"].chunks).flatten()
        a, b, n = (links.field(i).to_numpy().astype(np.int64) for i in range(3))
        pairs, which = np.unique(a << 32 | b, return_inverse=True)
        times = np.bincount(which, weights=n, minlength=len(pairs)).astype(np.int64)
        total = Stretch(fragment, *(sum(r[c] for r in rows) for c in ("n_a", "n_b", "n_groups")), pairs, times, all(r["same"] for r in rows))
        return pa.table([pa.array(table["doc_id"].to_pylist()[:1], doc_type), pa.array([rows[0]["row"]], pa.int64()),
                         pa.array([rows[0]["part"] // FAN_IN], pa.int32()),
                         pa.array([-(-rows[0]["parts"] // FAN_IN)], pa.int32()), *_columns([total])],
                        names=["doc_id", "row", "part", "parts", *_FRAGMENT_NAMES])
    return join


def aligned_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """How two tokenizers divide each text, one row per row of ``docs``.

    ``byte_level`` is the JSON file of a byte-level BPE tokenizer and
    ``pieces`` the model file of a SentencePiece tokenizer that puts a space in
    front; the first gets the same space.  Special tokens are ordinary text.

    Returns ``doc_id``, ``row`` (tells rows apart), ``n_a`` and ``n_b`` (tokens
    of each), ``n_groups``, ``n_links``, ``groups`` (token ids as
    ``a1,a2|b1;a3|b2``) and ``links``: each linked pair of ids and how often it
    occurs.  Null and empty texts, and texts that a tokenizer changes, have no
    tokens and an empty ``groups``.  Other columns are ignored.
    """
    doc_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {doc_type}, row long, part int, parts int, "

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in slices(batches, 250):
            stretches = aligner.align(*(batch.column(i).to_pylist() for i in (4, 5, 6)))
            yield pa.record_batch([*batch.columns[:4], *_columns(stretches)],
                                  names=["doc_id", "row", "part", "parts", *_FRAGMENT_NAMES])

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                       F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text"))
    is_long = F.coalesce(F.length("text") > RANGE_CHARS, F.lit(False))
    short = rows.where(~is_long).select("doc_id", "row", F.lit(0).alias("part"), F.lit(1).alias("parts"), "text",
                                        F.lit(0).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))
    # Ranges of one text go to different tasks; a given number of partitions is not merged again.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    divided = (rows.where(is_long).mapInArrow(_cut, schema + "text string, low long, high long")
               .repartition(tasks, "row", "part"))
    fragments = saved(divided.mapInArrow(align, schema + _FRAGMENT), "alignment-fragments")
    while (fragments.agg(F.max("parts")).first()[0] or 1) > 1:
        arrow_type = fragments.select("doc_id").limit(0).toArrow().schema.field(0).type
        fragments = saved(fragments.groupBy("row", F.floor(F.col("part") / FAN_IN))
                          .applyInArrow(_joiner(arrow_type), schema + _FRAGMENT), "alignment-fragments")

    joined = short.mapInArrow(align, schema + _FRAGMENT).unionByName(fragments)
    head = F.when(F.size("head_a") + F.size("head_b") > 0,
                  F.concat_ws("|", F.array_join(F.col("head_a").cast("array<string>"), ","),
                              F.array_join(F.col("head_b").cast("array<string>"), ",")))
    groups = F.concat_ws(";", head, F.when(F.col("groups") != "", F.col("groups")))
    return joined.select("doc_id", "row", *(F.when(F.col("same"), F.col(c)).otherwise(0).alias(c)
                                            for c in ("n_a", "n_b", "n_groups", "n_links")),
                         F.when(F.col("same"), groups).otherwise("").alias("groups"),
                         F.when(F.col("same"), F.col("links")).otherwise(F.array().cast(joined.schema["links"].dataType)).alias("links"))


def link_scores(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    The count of a pair of ids is the number of rows that link it.
    ``count_sum`` adds the counts of all links of a row; ``n_best`` counts the
    links whose pair has the highest count of all pairs with its first id, ties
    included.  Rows without links get zeros.  ``aligned`` should be a stored
    table: it is read more than once.
    """
    pairs = aligned.select("row", F.inline("links"))
    counts = saved(pairs.groupBy("a", "b").agg(F.count("*").alias("count")), "alignment-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = saved(counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")),
                  "alignment-rated")
    total = rated.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") >= max(1.0, total * FREQUENT_SHARE)

    def summed(linked: DataFrame) -> DataFrame:
        return linked.groupBy("row").agg(F.sum(F.col("n") * F.col("count")).alias("count_sum"),
                                         F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"))

    # Frequent pairs are few, by the share that defines them, so only links of rare pairs are shuffled.
    looked_up = pairs.join(F.broadcast(rated.where(frequent)), ["a", "b"], "left")
    rare = looked_up.where("count is null").select("row", "a", "b", "n").join(rated.where(~frequent), ["a", "b"])
    scores = (summed(looked_up.where("count is not null")).unionByName(summed(rare))
              .groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return (aligned.drop("links").join(scores, "row", "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}))


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two default tokenizers in ``folder``, or in the one that TOKENIZER_DIR names."""
    files = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return tuple(files)


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, with a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"), *tokenizer_files())
    return link_scores(saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
