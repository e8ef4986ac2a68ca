"""Keep rows with one of many keys without shuffling the table they are in."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the bitmap; it takes 1 MB whatever the number of keys.
SLOTS = 1 << 23
_BUCKET = 32768

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class KeyFilter:
    """A bitmap of hashed keys, small by construction.

    It never misses a key of ``keys`` but lets a few others through, more the
    more keys there are, so a join has to follow; that join then shuffles
    little more than the rows it keeps.
    """

    def __init__(self, keys: DataFrame, column: str):
        slot = F.pmod(F.col(column), F.lit(SLOTS)) + 1  # bitmap functions count from 1
        rows = (keys.where(F.col(column).isNotNull())
                .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
        bits = np.zeros(SLOTS + _BUCKET, dtype=bool)
        for row in rows:
            start = (row.bucket - 1) * _BUCKET
            bits[start:start + _BUCKET] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        self._bits = np.packbits(bits[:SLOTS])

    def keep(self, df: DataFrame, column: str, present: bool = True, then: Batches | None = None,
             schema: str | None = None) -> DataFrame:
        """Rows of ``df`` whose key may be among the keys, or with ``present=False`` those whose key is not.

        ``then`` works on the rows kept, in the same Python worker, and ``schema`` states what it returns.
        """
        bits, at = self._bits, df.columns.index(column)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.unpackbits(bits).astype(bool)
            for batch in batches:
                keys = np.asarray(batch.column(at))
                yield batch.filter(pa.array(held[keys % SLOTS] == present))
        return df.mapInArrow(lambda batches: then(keep(batches)), schema) if then else df.mapInArrow(keep, df.schema)
