"""Pack texts into batches of similar length with as little padding as possible.

Every batch is padded to the upper bound of its length bucket.  Dynamic
programming over the histogram of all lengths finds the bounds that need the
fewest padding tokens; inside a bucket, sequences fill batches up to a budget
of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import read_table, saved

#: Longer texts are cut into sequences of this many tokens, so the histogram has no more bars.
MAX_TOKENS = 2048
BUCKETS = 16
BATCH_TOKENS = 65536
#: Sequences are dealt into shards of about this many before they are numbered.
SHARD_ROWS = 20000
BLANKS = " \t\n\x0b\x0c\r"


def best_bounds(counts: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding."""
    lengths = np.array(sorted(counts))
    if not len(lengths):
        return []
    n = np.concatenate(([0], np.cumsum([counts[x] for x in lengths.tolist()]))).astype(np.float64)
    least = np.full(len(lengths) + 1, np.inf)
    least[0] = 0
    choices = []
    for _ in range(min(buckets, len(lengths))):
        # padded size of lengths i..j-1 in one bucket is their number times the longest
        step, choice = np.full_like(least, np.inf), np.zeros(len(least), dtype=np.int64)
        for j in range(1, len(least)):
            cost = least[:j] + (n[j] - n[:j]) * lengths[j - 1]
            choice[j] = int(np.argmin(cost))
            step[j] = cost[choice[j]]
        choices.append(choice)
        least = step
    bounds, at = [], len(lengths)
    for choice in reversed(choices):
        if at == 0:
            break
        bounds.append(int(lengths[at - 1]))
        at = int(choice[at])
    return bounds[::-1]


def word_count(text: Column) -> Column:
    """Words at ASCII white space, as a stand-in for tokens; pass another expression to use a tokenizer's counts."""
    return F.size(F.filter(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), lambda w: w != ""))


def word_pieces(text: Column, size: int) -> Column:
    """``text`` cut before every ``size``-th word; the pieces joined are the text again."""
    # Possessive, so that long pieces neither backtrack nor recurse.
    return F.regexp_extract_all(text, F.lit(f"[{BLANKS}]*+(?:[^{BLANKS}]++[{BLANKS}]*+){{1,{size}}}+"), F.lit(0))


def packed(docs: DataFrame, tokens: Column | None = None, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS,
           batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per sequence: its text, where it comes from and which batch it is in.

    ``doc_id``, ``first_token``, ``n_tokens`` and ``text`` of the sequence,
    ``padded_to`` (the bound of its bucket), and ``shard`` and ``batch``, which
    with ``padded_to`` name the batch.  No batch holds more than
    ``batch_tokens`` tokens with padding, unless one sequence alone does.
    Every token of every text is in exactly one sequence.  Texts that are null
    or without tokens give no sequence; repeated rows are packed each.  With
    ``tokens``, only the tokenizer knows where to cut, so every sequence of a
    long text comes with the whole text.
    """
    counted = docs.select("doc_id", "text", F.coalesce(tokens if tokens is not None else word_count(F.col("text")),
                                                       F.lit(0)).cast("long").alias("total"))
    pieces = (word_pieces(F.col("text"), max_tokens) if tokens is None
              else F.array_repeat("text", F.ceil(F.col("total") / max_tokens).cast("int")))
    first_token = F.col("piece").cast("long") * max_tokens
    sequences = saved(counted.where("total > 0")
                      .select("doc_id", "total", F.posexplode(F.when(F.col("total") <= max_tokens, F.array("text")).otherwise(pieces))
                              .alias("piece", "text"))
                      .select("doc_id", first_token.alias("first_token"),
                              F.least(F.lit(max_tokens), F.col("total") - first_token).cast("long").alias("n_tokens"), "text"),
                      "packing-sequences")
    counts = {r.n_tokens: r.n for r in sequences.groupBy("n_tokens").agg(F.count("*").alias("n")).collect()}
    bounds = best_bounds(counts, buckets)
    if not bounds:
        return sequences.select("*", *(F.lit(None).cast("long").alias(c) for c in ("padded_to", "shard", "batch")))
    shards = {b: -(-sum(n for x, n in counts.items() if low < x <= b) // SHARD_ROWS) for low, b in zip([0, *bounds], bounds)}
    padded_to = F.coalesce(*(F.when(F.col("n_tokens") <= b, F.lit(b)) for b in bounds)).cast("long")
    shard_count = F.coalesce(*(F.when(F.col("padded_to") == b, F.lit(n)) for b, n in shards.items()))
    order = Window.partitionBy("padded_to", "shard").orderBy("doc_id", "first_token")
    return (sequences.withColumn("padded_to", padded_to)
            .withColumn("shard", F.pmod(F.xxhash64("doc_id", "first_token"), shard_count).cast("long"))
            .withColumn("batch", F.floor((F.row_number().over(order) - 1)
                                         / F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_to"))))))


def run_length_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into batches."""
    return packed(read_table(spark, data_dir, "documents"))
