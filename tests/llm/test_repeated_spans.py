"""Repeated byte strings are removed exactly as a direct search would."""

import hashlib
import random
from collections import Counter

from tillstar.llm.repeated_spans import remove_repeated_spans


def by_search(texts, length):
    counts = Counter()
    data = [(t or "").encode() for t in texts]
    for d in data:
        counts.update(d[i:i + length] for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(seed):
    """Random syllables with planted copies, edits, periodic runs and accents."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["an", "to", "ré", "li", "so", "ß"]) for _ in range(rng.randint(1, 4)))
    base = [" ".join(word() for _ in range(rng.randint(5, 400))) for _ in range(12)]
    texts = list(base)
    for _ in range(14):
        words = rng.choice(base).split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    passage = " ".join(word() for _ in range(80))
    texts += [f"{word()} {passage[:rng.randint(150, 300)]} {word()}" for _ in range(10)]
    texts += [base[0], base[0], "ab" * 300, "x" * 201, "x" * 200, "x" * 199, "", None, "ab" * 90 + "ß"]
    return texts


def test_matches_direct_search(spark):
    for seed in range(2):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)],
                                     "doc_id long, text string, key string")
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
               for r in remove_repeated_spans(docs).collect()}
        assert [got[i] for i in range(len(texts))] == by_search(texts, 200)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (1, text), (None, "short"), (None, None), (2, "y" + text[:-20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_spans(docs).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, len(text) - 20, len(text), len(text)]
    assert remove_repeated_spans(docs.limit(0)).collect() == []
