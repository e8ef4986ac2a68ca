"""Turn conversations into training examples, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trained on.  Written out in full, the contexts
of one conversation repeat each other and grow with the square of its length.
So an example holds only the context that is new since the previous example
of its conversation; ``expanded`` joins them into whole examples on demand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.bytekit import slices

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(column: F.Column) -> F.Column:
    """Double every bar, so that no text can hold a control string: those have single bars."""
    return F.replace(F.coalesce(column, F.lit("")), F.lit("|"), F.lit("||"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, example, context, reply``.

    ``context`` is the marked-up text since the previous example up to where
    the reply begins, ``reply`` the escaped text of the assistant turn, the
    only part to train on.  Turns after the last assistant turn form a row
    whose ``reply`` is null.  Turns are ordered by ``turn``, then role and
    text.  Null roles and texts read as empty; a null ``conv_id`` is one
    conversation; other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    is_reply = F.coalesce(F.col("role") == "assistant", F.lit(False))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    # The end mark of a reply opens the context of the example after it.
    opening = F.when(F.lag(is_reply).over(order), F.lit(END)).otherwise(F.lit(""))
    marked = turns.select(
        "conv_id", F.row_number().over(order).alias("at"),
        F.coalesce(F.sum(is_reply.cast("long")).over(before), F.lit(0)).alias("example"),
        F.when(is_reply, F.concat(opening, head))
         .otherwise(F.concat(opening, head, escaped(F.col("text")), F.lit(END))).alias("context"),
        F.when(is_reply, escaped(F.col("text"))).alias("reply"))
    return (marked.groupBy("conv_id", "example")
            .agg(F.array_sort(F.collect_list(F.struct("at", "context"))).alias("parts"), F.max("reply").alias("reply"))
            .select("conv_id", "example", F.array_join("parts.context", "").alias("context"), "reply"))


def expanded(examples: DataFrame, unanswered: bool = False) -> DataFrame:
    """Whole examples: ``conv_id, example, prompt, reply`` with all preceding turns in ``prompt``.

    Turns after the last assistant turn belong to no example.  With
    ``unanswered`` they come as one more prompt, whose ``reply`` is null.
    """
    order = Window.partitionBy("conv_id").orderBy("example")
    so_far = F.collect_list(F.concat("context", F.coalesce("reply", F.lit("")))).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    whole = examples.select("*", F.concat(F.array_join(so_far, ""), "context").alias("prompt"))
    return (whole if unanswered else whole.where("reply is not null")).select("conv_id", "example", "prompt", "reply")


def parsed(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        role, _, text = part.removesuffix(END).partition(BODY)
        turns.append((role.replace("||", "|"), text.replace("||", "|")))
    return turns


def _read_back(last: str, replies: list[dict]) -> tuple:
    turns = parsed(last)
    said = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    trained = "".join(r["reply"].replace("||", "|") for r in sorted(replies, key=lambda r: r["example"]))
    return len(turns), said, len(trained), hashlib.sha256(trained.encode()).hexdigest()


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Write examples out whole and read them back: per conversation its turns, what is trained on, and their digests.

    ``n_turns``, ``turns_sha256`` (role, line break, text, line break for each
    turn), ``loss_chars``, ``loss_sha256`` (all text trained on, in order) and
    ``formatted_chars``, the length of all whole examples and of the unanswered
    prompt, if there is one.  The last of these holds every turn, so turns are
    read from it alone and only lengths and replies are kept of the others.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [_read_back(*parts) for parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string())
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds)), batch.column(3)],
                                  names=names)

    whole = expanded(examples, unanswered=True).select(
        "conv_id", "example", "reply", F.concat("prompt", F.coalesce(F.concat("reply", F.lit(END)), F.lit(""))).alias("text"))
    return (whole.groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("last"),
                 F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply"))).alias("replies"),
                 F.sum(F.length("text").cast("long")).alias("formatted_chars"))
            .mapInArrow(digest, f"conv_id {dict(examples.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long"))
