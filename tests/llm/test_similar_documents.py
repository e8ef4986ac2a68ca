"""Similar documents are grouped exactly as comparing all pairs would."""

import random
import re

from tests.conftest import plan_nodes
from tillstar.llm.similar_documents import PARITY_WORDS, _group_pairs, similar_groups


def by_all_pairs(rows, size, percent):
    sets = []
    for _, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^ \t-\r]+", low)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    part = list(range(len(rows)))

    def root(i):
        while part[i] != i:
            i = part[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                part[root(i)] = root(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(ids[root(i)])) for i, (doc, _) in enumerate(rows))


def made_up_rows(seed):
    """Random words with families of edited copies around the threshold."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 6)))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 12, 60, 250]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    line = " ".join(word() for _ in range(20))
    texts += [f"{' '.join(word() for _ in range(15))} {line}\n{word()}" for _ in range(15)]
    texts += [texts[5].upper(), texts[5] + " ", "one two", "One\ttwo", "", None, " \n", "a a a a a a a", "a a a a a"]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_matches_all_pairs(spark):
    for seed, size, percent in ((1, 4, 85), (2, 5, 80)):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string")
        got = sorted(tuple(r) for r in similar_groups(docs, size, percent).collect())
        assert got == by_all_pairs(rows, size, percent)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert got == sorted([(4, 2, 4), (4, 2, 4), (None, 2, 4), (None, 0, None)], key=str)
    assert similar_groups(docs.limit(0)).collect() == []


def test_many_groups_at_one_element_leave_few_pairs(spark):
    """Sets that share an element but little else are told apart inside the join, not after it."""
    rng = random.Random(3)
    classes = spark.createDataFrame([(i, 200, [rng.getrandbits(63) for _ in range(PARITY_WORDS)]) for i in range(60)],
                                    "class long, n_shingles long, parity array<long>")
    meetings = classes.selectExpr("7L as element", "class as family", "class", "n_shingles", "60L as holders",
                                  "class as component")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = _group_pairs(meetings, classes, 85)
        assert pairs.collect() == []
        made = [n.metrics().apply("numOutputRows").value() for n in plan_nodes(pairs) if "Join" in n.nodeName()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert made and max(made) < 1000  # there are 1,770 pairs
