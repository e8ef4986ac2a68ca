"""Find and mask personal data by expanding from anchors.

One Aho-Corasick pass finds the characters and cues that personal data cannot
do without: at-signs, plus signs, digits, URL schemes and words such as
``password``, in upper or lower case.  From each, a local parser expands to the boundaries of the
address, number or account and checks it.  Text without anchors costs one scan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.bytekit import slices
from tillstar.llm.storage import read_table

#: Kinds with a fixed grammar, in the order in which their spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds found besides: URLs that carry a login, named accounts and secrets, and
#: numbers that run into a neighbour and so fit none of the fixed grammars.
MORE_KINDS = ("url", "account", "number")

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("password", "passwd", "token", "api_key", "secret", "iban", "account", "akia")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN_URL = re.compile(r"[A-Za-z]+://[^\s/@:]+:[^\s/@]+@[^\s/]+")
_ASSIGNED = re.compile(r"""\s?[=:]\s?["']?([A-Za-z0-9_+/.-]{8,})""")
_KEY_ID = re.compile(r"AKIA[A-Z0-9]{12,}")
_IBAN = re.compile(r"[ :]{0,2}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)")
_WHOLE_PHONE = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,2}(?![0-9])")
_WHOLE_NUMBER = re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, patterns in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("scheme", SCHEMES), ("cue", CUES)):
        for pattern in patterns:
            found.add_word(pattern, (kind, len(pattern), pattern))
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of every kind in ``text``, in code points with an exclusive end.

    Spans of one kind never overlap.  A span of ``MORE_KINDS`` is left out
    where a fixed kind covers it.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in (*BASE_KINDS, *MORE_KINDS)}
    free = dict.fromkeys(BASE_KINDS, 0)  # where the next match of each kind may start
    folded = text.encode().lower().decode()  # lowers A to Z only, so positions stay those of the text
    for last, (anchor, length, pattern) in _anchors().iter(folded):
        at = last - length + 1
        if anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                spans["email"].append((start, m.end()))
                free["email"] = m.end()
        elif anchor == "0":
            if at >= free["ip"] and (at == free["ip"] or not "0" <= text[at - 1] <= "9") and (m := _IP.match(text, at)):
                free["ip"] = m.end()
                if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups()):
                    spans["ip"].append(m.span())
            if at >= free["card"] and (m := _DIGITS.match(text, at)):
                free["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                    spans["card"].append(m.span())
                else:
                    spans["number"] += [n.span() for n in _WHOLE_NUMBER.finditer(text, at, m.end())]
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                free["phone"] = m.end()
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans["phone"].append(m.span())
                elif whole := _WHOLE_PHONE.match(text, at):
                    spans["number"].append(whole.span())
        elif anchor == "scheme":
            if m := _LOGIN_URL.match(text, at):
                spans["url"].append(m.span())
        elif pattern == "akia":
            if m := _KEY_ID.match(text, at):
                spans["account"].append(m.span())
        elif m := (_IBAN if pattern == "iban" else _ASSIGNED).match(text, last + 1):
            if any(map(str.isdigit, m[1])):
                spans["account"].append(m.span(1))
    taken = sorted(s for kind in BASE_KINDS for s in spans[kind])
    for kind in MORE_KINDS:
        kept, end = [], 0
        for span in sorted(set(spans[kind])):
            if span[0] >= end and not any(a <= span[0] and span[1] <= b for a, b in taken):
                kept.append(span)
                end = span[1]
        spans[kind] = kept
    return spans


def masked(text: str, spans: dict[str, list[tuple[int, int]]]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one mark."""
    out, at = [], 0
    for start, end, kind in sorted((*span, kind) for kind, found in spans.items() for span in found):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in spans[kind])


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with the personal data found in its whole text.

    ``doc_id``, a count per fixed kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256`` of their listed spans, and ``spans`` with all
    spans as ``kind:start:end``.  A null text counts as empty; other columns
    are ignored; repeated rows each give a row.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                spans = find_spans(text or "")
                base = _listed(spans, BASE_KINDS)
                rows.append((*(len(spans[k]) for k in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(),
                             _listed(spans, (*BASE_KINDS, *MORE_KINDS))))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                  names=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, {counts}, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by marks; a null text stays null."""
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [None if t is None else masked(t, find_spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))
    return docs.mapInArrow(mask, docs.schema)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))
