"""Operators that learn from or lay out a whole table."""

import hashlib
import io
import random
import zipfile

from pyspark.sql import functions as F

from tillstar.llm.length_packing import best_bounds, packed
from tillstar.llm.quality_classifier import quality_scores
from tillstar.llm.similar_documents import one_of_each_group
from tillstar.llm.web_archives import members, read_archives, write_archives


def test_best_bounds_match_all_choices():
    from itertools import combinations
    rng = random.Random(3)
    for _ in range(30):
        counts = {x: rng.randint(1, 9) for x in rng.sample(range(1, 40), rng.randint(1, 7))}
        lengths, k = sorted(counts), rng.randint(1, 4)
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in counts.items())
        best = min(cost((*c, lengths[-1])) for m in range(min(k, len(lengths))) for c in combinations(lengths[:-1], m))
        found = best_bounds(counts, k)
        assert len(found) <= k and cost(found) == best
    assert best_bounds({}, 4) == []


def test_packing_covers_every_token_within_budget(spark):
    rng = random.Random(4)
    sizes = [rng.randint(0, 90) for _ in range(200)] + [1000]
    docs = spark.createDataFrame([(i, " ".join("w" * n) if n else None) for i, n in enumerate(sizes)], "doc_id long, text string")
    rows = packed(docs, max_tokens=100, buckets=4, batch_tokens=400).collect()
    seen = {i: 0 for i in range(len(sizes))}
    for r in sorted(rows):
        assert r.first_token == seen[r.doc_id] and r.n_tokens <= r.padded_to
        seen[r.doc_id] += r.n_tokens
    assert list(seen.values()) == sizes
    batches = {}
    for r in rows:
        batches.setdefault((r.padded_to, r.shard, r.batch), []).append(r)
    assert all(len(rows) * bound <= 400 for (bound, _, _), rows in batches.items())
    assert packed(docs.limit(0)).count() == 0


def test_packed_sequences_hold_the_texts(spark):
    texts = ["\n one  two\tthree ", " " + "\n".join(f"é{i} " for i in range(5000)), "w " * 2048]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(packed(docs).collect(), key=lambda r: (r.doc_id, r.first_token))
    assert all(len(r.text.split()) == r.n_tokens for r in rows)
    assert ["".join(r.text for r in rows if r.doc_id == i) for i in range(3)] == texts
    given = packed(docs, tokens=F.lit(5), max_tokens=2).collect()
    assert sorted((r.doc_id, r.first_token, r.n_tokens) for r in given) == [(i, 2 * k, n) for i in range(3) for k, n in enumerate((2, 2, 1))]
    assert all(r.text == texts[r.doc_id] for r in given)


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9)))
    rows, labels = [], []
    for i in range(800):
        words = [word() for _ in range(rng.randint(30, 200))]
        if i % 3 == 0:  # made-up junk
            words = [w + rng.choice(["!!", "$$$", "###"]) for w in words] if i % 2 else [w for w in words for _ in range(6)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 0), 0))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = quality_scores(docs, marks).collect()
    held = [r for r in got if r.held_out and r.doc_id < 800]
    assert len(got) == 802 and 120 < len(held) < 280 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 3 != 0) for r in held) > 0.95 * len(held)
    assert {r.score for r in quality_scores(docs, marks.limit(0)).collect()} == {0.5}


def test_archives_round_trip(spark, scratch):
    long, short = "é" * 80, "tiny"
    html = [long, short, None, long, short, "", "x" * 5000, long]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i} b", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    archives = write_archives(pages, f"file://{scratch}/zips")
    got = {r.page_id: r for r in read_archives(archives, f"file://{scratch}/zips").collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if i in (3, 7) else ("response", None))


def test_zip_directory(tmp_path):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        with z.open("big", "w", force_zip64=True) as f:
            f.write(b"stored bytes")
        z.writestr("packed", "y" * 99, compress_type=zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    data = buffer.getvalue()
    found = members(buffer, len(data))
    start, length = found["big"]
    assert list(found) == ["big"] and data[start:start + length] == b"stored bytes"


def test_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text), (2, text + " end"), (2, text + " end"), (9, "other"), (None, text), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(((r.doc_id, r.text) for r in one_of_each_group(docs).collect()), key=str) == sorted(
        [(2, text + " end"), (9, "other"), (None, text), (None, None), (7, "")], key=str)


def test_one_of_each_group_with_reused_ids(spark):
    text, unlike = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(1, text), (5, text + " end"), (5, unlike), (5, unlike), (5, "short one"), (6, unlike + " end")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, text), (5, "short one"), (5, unlike)]
