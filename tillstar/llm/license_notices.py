"""Find licence notices in texts, also when they are slightly misspelt.

A notice of ``k + 1`` pieces with at most ``k`` errors has at least one piece
intact (the pigeonhole principle).  One Aho-Corasick pass over the words of a
text finds such pieces; only around them does the regex library's bounded-error
matching check the whole notice and report where it stands.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.bytekit import slices
from tillstar.llm.storage import read_table

#: Phrases that count as they stand, word by word.
EXACT_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices also found with a few characters changed, added or lost.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license": "gpl",
    "general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "all rights reserved": "proprietary",
}
#: One error for every so many characters of a notice.
CHARS_PER_ERROR = 12

# On UTF-8 bytes: digits, letters and whatever is not ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _errors(notice: str) -> int:
    return len(notice) // CHARS_PER_ERROR


@lru_cache(maxsize=1)
def _seeds() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    seeds: dict[str, list[tuple[str, int]]] = {f" {p} ": [(p, 0)] for p in EXACT_PHRASES}
    for notice in NOTICES:
        pieces = _errors(notice) + 1
        cuts = [len(notice) * i // pieces for i in range(pieces + 1)]
        for start, stop in zip(cuts, cuts[1:]):
            seeds.setdefault(notice[start:stop], []).append((notice, start))
    found = ahocorasick.Automaton()
    for seed, owners in seeds.items():
        found.add_word(seed, (len(seed), owners))
    found.make_automaton()
    return found, {n: regex.compile(f"(?b)(?:{n}){{e<={_errors(n)}}}") for n in NOTICES}


def find_notices(text: str) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, int]]]:
    """Number of words, exact phrases as (word, label), and notices as (first word, last word, label, errors)."""
    words = _WORD.findall(text.encode("utf-8", "replace").lower())
    line = f" {b' '.join(words).decode('latin-1')} "  # one character a byte, so that positions agree
    automaton, patterns = _seeds()
    exact, windows = [], {}
    for last, (length, owners) in automaton.iter(line):
        for notice, offset in owners:
            start = last - length + 1
            if notice in EXACT_PHRASES and length == len(notice) + 2:
                exact.append((start, EXACT_PHRASES[notice]))
            else:
                slack = _errors(notice)
                low, high = max(0, start - offset - slack), start - offset + len(notice) + slack
                spans = windows.setdefault(notice, [])
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = max(high, spans[-1][1])
                else:
                    spans.append([low, high])
    near = [(m.start(), m.end(), NOTICES[notice], sum(m.fuzzy_counts))
            for notice, spans in windows.items() for low, high in spans
            for m in patterns[notice].finditer(line, low, high)]
    if not exact and not near:
        return len(words), [], []
    spaces = [i for i, c in enumerate(line) if c == " "]
    word = lambda at: min(max(0, bisect_right(spaces, at) - 1), len(words) - 1)
    return (len(words), sorted((word(at), label) for at, label in exact),
            sorted((word(a + (line[a] == " ")), word(b - 1 - (line[b - 1] == " ")), label, n) for a, b, label, n in near))


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document with the licence notices in its whole text.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for phrases that stand word by word (A-Z in lower case, punctuation
    ignored); ``labels`` with those of near matches too; ``score``, 1 for an
    exact phrase and less for each error, 0 without a notice; ``notices`` with
    the near matches as ``label:first word:last word:errors``.  A null text
    counts as empty and gets empty labels; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                n, exact, near = find_notices(text or "")
                at = [word for word, _ in exact]
                base = {label for _, label in exact}
                score = 1.0 if exact else max((1 - 0.1 * errors for *_, errors in near), default=0.0)
                rows.append((n, len(exact), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | {label for _, _, label, _ in near})), max(0.0, score),
                             ",".join(f"{label}:{a}:{b}:{e}" for a, b, label, e in near)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                  names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                         "labels", "score", "notices"])
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double, notices string")


def run_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_notices(read_table(spark, data_dir, "documents"))
