"""Encode texts with a byte-level BPE vocabulary, and decode them again.

Merging pairs by rank, over and over, is the usual way.  Here an Aho-Corasick
automaton finds every vocabulary entry in a piece of text, and the longest
entry at each place is tried first.  Two neighbours are allowed if merging
their joined bytes by rank gives the same two tokens; only the sequence that
merging the whole piece gives has no forbidden neighbours.  Where none of the
entries at a place fits its left neighbour, the search steps back, and a place
that failed once is never tried again, so the time is linear in the text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bytekit import slices
from tillstar.llm.storage import read_table

#: How the vocabulary's texts were split before tokens were merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Pieces up to this many characters are remembered with their tokens, until there are as many as this.
REMEMBERED_LENGTH = 64
REMEMBERED_PIECES = 1 << 17
#: Entries are looked up this many places at a time, so that a piece of any length needs little memory.
LOOKUP_PLACES = 1 << 14
#: Longer texts are split lazily.
LONG_TEXT = 1 << 20


class _Remembered(dict):
    """Tokens of pieces seen before; short pieces are kept until the table is full."""

    def __init__(self, search):
        super().__init__()
        self._search = search

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self._search(piece.encode())
        if len(piece) <= REMEMBERED_LENGTH and len(self) < REMEMBERED_PIECES:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for the vocabulary in a rank file (a base64 token and its rank on each line)."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._longest = max(map(len, self.ranks), default=0)
        self._split = regex.compile(pattern)
        # For each entry the longest other entry that it begins with.
        self._shorter = {rank: next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)
                         for token, rank in self.ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._fits = lru_cache(maxsize=1 << 17)(self._unmerged)
        self._pieces = _Remembered(self._search)

    def encode(self, text: str) -> array:
        """The token ids of ``text``; strings that look like special tokens are ordinary text."""
        pieces = (self._split.findall(text) if len(text) < LONG_TEXT else (m[0] for m in self._split.finditer(text)))
        return array("i", chain.from_iterable(map(self._pieces.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _unmerged(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens by rank ends in just these two."""
        pair = [self.tokens[left], self.tokens[right]]
        parts = [bytes([b]) for b in b"".join(pair)]
        none = len(self.ranks)
        ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in range(max(0, at - 1), min(at + 1, len(ranks))):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], none)
        return parts == pair

    def _longest_at(self, text: str, block: int) -> dict[int, int]:
        """The longest entry that begins at each place of a block."""
        start = block * LOOKUP_PLACES
        # Matches come in the order of their ends, so the longest one at a place is the last.
        return {end - before: rank for end, (before, rank)
                in self._automaton.iter(text, start, min(len(text), start + LOOKUP_PLACES + self._longest - 1))}

    def _search(self, data: bytes) -> tuple[int, ...]:
        if data in self.ranks:
            return (self.ranks[data],)
        text, tokens, shorter, fits = data.decode("latin-1"), self.tokens, self._shorter, self._fits
        ids: list[int] = []
        dead: set[int] = set()
        block, longest = 0, self._longest_at(text, 0)
        at, rank = 0, longest.get(0)
        while True:
            while rank is not None and (at + len(tokens[rank]) in dead or ids and not fits(ids[-1], rank)):
                rank = shorter[rank]
            if rank is not None:
                ids.append(rank)
                at += len(tokens[rank])
                if at == len(data):
                    return tuple(ids)
                if at // LOOKUP_PLACES != block:
                    block = at // LOOKUP_PLACES
                    longest = self._longest_at(text, block)
                rank = longest.get(at)
            elif ids:
                dead.add(at)
                last = ids.pop()
                at -= len(tokens[last])
                rank = shorter[last]
            else:
                raise ValueError("the vocabulary lacks single bytes of the text")


@lru_cache(maxsize=2)
def _bpe(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def _lists(values: list[array]) -> pa.Array:
    ends = array("i", [0])
    for ids in values:
        ends.append(ends[-1] + len(ids))
    flat = array("i", chain.from_iterable(values))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)]))


def rank_file(folder: str | None = None) -> bytes:
    """The default vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of ids) of every row of ``docs``, whole texts each.

    ``ranks`` is the content of a rank file; it is of fixed size and travels to
    the tasks.  Null and empty texts have no tokens.  Repeated rows are encoded
    each.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks, pattern)
        for batch in slices(batches, 500):
            tokens = [bpe.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), _lists(tokens)], names=["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, tokens array<int>")


def decoded(tokenised: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of ``tokenised`` with ``data``, the bytes that ``tokens`` stand for.

    Bytes, because a list of tokens may end within a character.  A null list
    gives null.  All columns are kept; one named ``data`` is replaced.
    """
    rows = tokenised.drop("data")
    names, at = [*rows.columns, "data"], rows.columns.index("tokens")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks, SPLIT_PATTERN)
        for batch in slices(batches, 500):
            ids = batch.column(at)
            values, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
            data = [bpe.decode(values[start:stop].tolist()) if known else None
                    for known, start, stop in zip(ids.is_valid().to_pylist(), ends, ends[1:])]
            yield pa.record_batch([*batch.columns, pa.array(data, pa.binary())], names=names)

    return rows.mapInArrow(decode, ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + ", data binary")


def run_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and of the bytes that they decode to."""
    ranks = rank_file()
    return decoded(encoded(read_table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
