"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule rejects a document when a measure of its text reaches a cutoff.  The
cutoffs come from labelled documents: per stratum (language) and rule, the
lowest cutoff for which the exact binomial test shows, at a joint error of
``CONFIDENCE_ERROR`` over all strata and rules, that at most ``FALSE_REJECTS``
of good documents fall to it.  Where labels are too few to show that, the rule
rejects nothing.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.keyfilter import KeyFilter
from tillstar.llm.storage import read_table, saved

#: Share of good documents that each rule may reject in each stratum.
FALSE_REJECTS = 0.01
#: Chance that any cutoff breaks that promise.
CONFIDENCE_ERROR = 0.05
#: Cutoffs are multiples of this; measures are shares or rates per word.
STEP = 0.02
TOP_BIN = 100

RULES = {
    "symbol_rate": "n_symbols / n_words",
    "shout_rate": "n_shouts / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BLANKS = " \t\n\x0b\x0c\r"


def _with_repeat_words(docs: DataFrame) -> DataFrame:
    """Count the words inside three-word windows that occur at least twice.

    The windows are sorted by hash, so equal ones are neighbours.  Each step is
    a column of its own: an expression inside a lambda runs for every element.
    """
    at = F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0)))
    window = lambda i: F.struct(F.xxhash64(*(F.get("_words", i + k) for k in range(3))).alias("h"), i.alias("at"))
    same = lambda i, w: F.coalesce(F.get("_windows", i)["h"] == w["h"], F.lit(False))
    docs = docs.withColumn("_windows", F.sort_array(F.transform(at, window)))
    docs = docs.withColumn("_repeats", F.sort_array(F.transform(
        F.filter("_windows", lambda w, i: same(i + 1, w) | same(i - 1, w)), lambda w: w["at"])))
    # Windows overlap, so each adds only the words since the one before it.
    added = lambda start, i: F.when(i == 0, F.lit(3)).otherwise(F.least(F.lit(3), start - F.get("_repeats", i - 1)))
    counted = F.aggregate(F.transform("_repeats", added), F.lit(0), lambda total, n: total + n)
    return docs.withColumn("_repeat_words", counted.cast("long")).drop("_windows", "_repeats")


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    split_words = F.filter(F.split(F.translate(text, _BLANKS, " " * len(_BLANKS)), " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    counted = _with_repeat_words(docs.withColumn("_words", split_words).withColumn("_lines", lines))
    # Generated columns are a barrier: a filter on a plain column would be moved
    # below and repeat its whole expression, once for every use.
    counts = F.inline(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^!]+", "")).cast("long").alias("n_shouts"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeat_words").alias("n_repeat_words"))))
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counted.select(*docs.columns, counts).withColumn("base_failed", F.expr(failed))


def _bin(measure: str) -> Column:
    return F.least(F.lit(TOP_BIN), F.floor(F.coalesce(F.expr(measure), F.lit(0.0)) / STEP + 1e-9)).cast("int")


def _log_factorial(x: Column) -> Column:
    """Stirling's series from nine upwards, brought down to ``x``; right to ten digits."""
    z = x + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - sum((F.log(x + float(i)) for i in range(1, 9)), F.lit(0.0))


def _chance_of_so_few(k: Column, n: Column, share: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials and chance ``share``, where k is below the mean.

    Terms are summed from the largest down; what is left after 5,000 of them
    is replaced by its geometric bound, so the result is never too small.
    """
    largest = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                    + k * math.log(share) + (n - k) * math.log1p(-share))
    odds = (1 - share) / share
    ratio = lambda j: j * odds / (n - j + 1)
    steps = F.sequence(F.lit(0), F.least(k, F.lit(5000)).cast("int"))
    total = F.aggregate(steps, F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
                        lambda acc, i: F.struct((acc["sum"] + acc["term"]).alias("sum"),
                                                (acc["term"] * ratio(k - i)).alias("term")))
    return largest * (total["sum"] + total["term"] / F.greatest(1 - ratio(k), F.lit(1e-9)))


def cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per stratum the lowest safe bin of each rule; a rule without one is null.

    ``labels`` marks good documents by ``quality`` = 1.  Those that fail the
    fixed rules are left out, as no cutoff decides about them.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    bins = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), _bin(measure).alias("bin"))
                               for rule, measure in RULES.items())))
    counts = (measured.where("not base_failed").join(good, "doc_id")
              .select(F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), bins.alias("b"))
              .groupBy("stratum", "b.rule", "b.bin").agg(F.count("*").alias("n")))
    per_rule = counts.groupBy("stratum", "rule").agg(
        F.sum("n").cast("double").alias("n"), F.collect_list(F.struct("bin", "n")).alias("bins"))
    tests = per_rule.agg(F.greatest(F.count("*"), F.lit(1)).alias("tests"))  # one row
    tried = per_rule.crossJoin(tests).select("stratum", "rule", "n", "bins", "tests", F.explode(F.sequence(F.lit(1), F.lit(TOP_BIN))).alias("bin"))
    rejected = F.aggregate("bins", F.lit(0.0), lambda acc, b: acc + F.when(b["bin"] >= F.col("bin"), b["n"]).otherwise(0))
    safe = (tried.select("*", F.explode(F.array(rejected)).alias("k")).where(F.col("k") < F.col("n") * FALSE_REJECTS)
            .where(_chance_of_so_few(F.col("k"), F.col("n"), FALSE_REJECTS)
                   <= F.lit(CONFIDENCE_ERROR) / F.col("tests")))
    return safe.groupBy("stratum").agg(*(F.min(F.when(F.col("rule") == rule, F.col("bin"))).alias(f"cut_{rule}")
                                         for rule in RULES))


def with_verdict(measured: DataFrame, cuts: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: the document passes the fixed rules and stays below every cutoff of its stratum."""
    placed = measured.withColumn("_stratum", F.coalesce(F.col(stratum), F.lit("")))
    judged = placed.join(cuts.withColumnRenamed("stratum", "_stratum"), "_stratum", "left")
    reached = F.lit(False)
    for rule, measure in RULES.items():
        reached = reached | F.coalesce(_bin(measure) >= F.col(f"cut_{rule}"), F.lit(False))
    return (judged.withColumn("kept", ~F.col("base_failed") & ~reached)
            .drop("_stratum", *(f"cut_{rule}" for rule in RULES)))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    Null texts count as empty and fail; a null language is a stratum of its
    own; other columns are ignored; repeated rows each give a row.
    """
    measured = saved(with_measures(docs.select("doc_id", "text", "lang")).drop("text"), "quality-measures")
    return with_verdict(measured, cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def labelled_measures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of the documents that may have a label.

    Texts are measured where they are, so that only their counts are joined to
    the labels.
    """
    key = F.xxhash64("doc_id").alias("key")
    labelled = KeyFilter(labels.select(key), "key").keep(docs.select(key, "doc_id", "text", "lang"), "key")
    return with_measures(labelled).drop("key", "text")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    cuts = saved(cutoffs(labelled_measures(docs, labels), labels), "quality-cutoffs")
    own = F.struct(*docs.columns).alias("own")  # so that no column clashes with a count
    judged = with_verdict(with_measures(docs.select("text", "lang", own)), cuts)
    return judged.where("kept").select("own.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
