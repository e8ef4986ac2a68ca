"""Byte-level BPE against the tiktoken library, and the way back to the same bytes."""

import os
import random

import pytest
import tiktoken

from tillstar.llm.byte_tokens import RANK_FILE, SPLIT_PATTERN, ByteBpe, decoded, encoded, rank_file, run_byte_tokens


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), "rb") as file:
        bpe = ByteBpe(file.read())
    return bpe, tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def test_same_tokens_as_merging_by_rank(pair):
    bpe, reference = pair
    dice = random.Random(7)
    entries = list(bpe.ranks)
    texts = ["", " ", "a" * 3000, " " * 3000, "\n \n  x", "<|endoftext|>", "ab" * 9000, "naïve 東京タワー 🙂🙂", "it's we'll I'd"]
    texts += ["".join(dice.choices("etaoin", k=20000))]
    texts += ["".join(dice.choices("ab cdeioénst日本 \n'", k=dice.randint(1, 60))) for _ in range(500)]
    texts += [b"".join(dice.choices(entries, k=dice.randint(1, 12))).decode(errors="replace") for _ in range(1500)]
    for text in texts:
        assert list(bpe.encode(text)) == reference.encode_ordinary(text), text
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_tables_with_odd_rows(spark):
    rows = [(1, None, "x", 1), (2, "", "x", 2), (3, "one two", None, 3), (3, "one two", None, 3), (None, " é\n", "x", 4),
            (5, "very long text, " * 100_000, "x", 5)]
    ranks = rank_file()
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, data int")
    back = decoded(encoded(docs, ranks), ranks).collect()
    assert sorted((r.doc_id or 0, bytes(r.data)) for r in back) == sorted((r[0] or 0, (r[1] or "").encode()) for r in rows)
    assert {len(r.tokens) for r in back if r.doc_id in (1, 2)} == {0}
    assert encoded(docs.limit(0), ranks).count() == 0
    unknown = spark.createDataFrame([(None, 1), ([], 2), ([10, 20], 3)], "tokens array<int>, `a b` int")
    assert [r.data for r in decoded(unknown, ranks).orderBy("a b").collect()] == [None, b"", b"+5"]


def test_digests_of_a_folder(spark, small_dir):
    rows = run_byte_tokens(spark, small_dir).collect()
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as digest")
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {r.doc_id: r.digest for r in texts.collect()}
    assert all((r.n_tokens == 0) == (r.ids_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855") for r in rows)
