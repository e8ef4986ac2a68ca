"""Token alignment against a direct comparison of every pair of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstar.llm import token_alignment
from tillstar.llm.token_alignment import Aligner, Fragment, aligned_tokens, link_scores, ranges, run_token_alignment, tokenizer_files

# Texts are made up for the tests.
TEXTS = [None, "", " ", "Hello  world", "internationalization of naïve words", "a ", " \n x\ty", "日本語の文 です", "▁ is not a space",
         "<s> </s> <|endoftext|>", "same words here", "same words here", "crossing\n  lines \n\n end", "🙂 x²½ №"]


@pytest.fixture(scope="module")
def files():
    return tokenizer_files()


def expected(texts):
    """Groups and links of each text, by comparing all byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL_FILE))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    alphabet = token_alignment._byte_alphabet()
    found = []
    for text in texts:
        sides = [[], []]
        if text:
            encoding = a_side.encode(" " + text, add_special_tokens=False)
            sides[0] = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(encoding.ids, encoding.tokens)]
            sides[1] = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
                        for i in b_side.encode(text) for p in [b_side.id_to_piece(i)]]
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = [[], []]
        spans = []
        for side in sides:
            at, each = 0, []
            for i, token in side:
                each.append((i, at, at + len(token)))
                at += len(token)
            spans.append(each)
        links = Counter((a, b) for a, s, e in spans[0] for b, t, f in spans[1] if max(s, t) < min(e, f))
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in spans)
                          for low, high in zip([0, *cuts], cuts))
        found.append((len(spans[0]), len(spans[1]), len(cuts), links, groups))
    return found


def check(rows, texts):
    want = expected(texts)
    count = Counter(pair for *_, links, _ in want for pair in links)
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    assert len(rows) == len(texts)
    for row in rows:
        n_a, n_b, n_groups, links, groups = want[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, n_groups, sum(links.values())), texts[row.doc_id]
        assert row.groups == groups
        assert row.count_sum == sum(n * count[pair] for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if count[pair] == highest[pair[0]])


def test_tables_against_direct_comparison(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", 0.01)  # so that some pairs are rare and some are not
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, `row` int, links string")
    check(link_scores(token_alignment.saved(aligned_tokens(docs, *files), "test")).collect(), TEXTS)
    assert link_scores(aligned_tokens(docs.limit(0), *files)).count() == 0


def test_long_texts_are_joined_from_ranges(spark, files):
    dice = random.Random(5)
    words = ["internationalization", "naïve", "of", "counterrevolutionary", "日本語", "x,y;z", "\n", "", "0.12345678"]
    texts = [" ".join(dice.choices(words, k=90_000)), "short", "unbroken" * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in aligned_tokens(docs, *files).collect()}
    aligner = Aligner(*files)
    for i, text in enumerate(texts):
        whole = aligner.align([" " + text], [0], [None])[0]
        assert rows[i].groups == whole.fragment.whole()
        assert (rows[i].n_a, rows[i].n_b, rows[i].n_groups) == (whole.n_a, whole.n_b, whole.n_groups)
        assert [tuple(r) for r in rows[i].links] == [(k >> 32, k & 0xFFFFFFFF, n) for k, n in zip(whole.links.tolist(), whole.times.tolist())]


def test_fragments_join_in_any_grouping(files):
    aligner = Aligner(*files)
    text = " antidisestablishmentarianism and internationalization,\n  of counterrevolutionaries 日本語" * 9
    whole = aligner.align([text], [0], [None])[0]
    for size in (81, 100, 150):
        parts = [aligner.align(*([x] for x in part))[0].fragment for part in ranges(text, size)]
        assert len(parts) > 2
        for cut in range(1, len(parts)):
            halves = [reduce(Fragment.__add__, half) for half in (parts[:cut], parts[cut:])]
            assert (halves[0] + halves[1]).whole() == whole.fragment.whole()


def test_documents_of_a_folder(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()]
    rows = {r.doc_id: r for r in run_token_alignment(spark, small_dir).collect()}
    for row, (n_a, n_b, n_groups, links, groups) in zip((rows[i] for i in sorted(rows)), expected(texts[:40])):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, n_groups, sum(links.values()))
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
