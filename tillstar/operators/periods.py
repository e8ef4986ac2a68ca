"""Comparison with the adjacent earlier period of the same entity.

The previous value is read with a range frame of exactly one period back, so
a gap (a quarter or month without sales) gives NULL rather than the last
period that happens to exist, which is what a plain ``lag`` would return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], period: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the same keys at ``period - 1`` (NULL if absent)."""
    frame = Window.partitionBy(*keys).orderBy(F.col(period)).rangeBetween(-1, -1)
    return df.withColumn(out, F.max(F.col(value)).over(frame))
