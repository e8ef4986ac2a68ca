"""A warehouse of Parquet tables under one shared folder.

Each table is a folder partitioned by ``load_id``.  A load writes only its own
partition (dynamic partition overwrite) and compares against all *other* loads,
so re-running or retrying a load rewrites the same rows: the write is
idempotent, stored rows of other loads never change, and keys already stored
are never inserted again (insert-if-absent).  Load ids are texts that name one
load of one source for good, such as a feed's date or a stream and its batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOAD_COLUMN = "load_id"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def read_stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """The stored table, or None when nothing was ever written to it."""
    path = table_path(warehouse, name)
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if not schema.fields:
        return None
    # Load ids are text.  Left to itself, Spark reads folders named 007 and 7 as one number.
    fields = [StructField(f.name, StringType()) if f.name == LOAD_COLUMN else f for f in schema.fields]
    return spark.read.schema(StructType(fields)).parquet(path)


def absent_rows(spark: SparkSession, warehouse: str, name: str, incoming: DataFrame,
                key: list[str] | tuple[str, ...], load_id: str) -> DataFrame:
    """Rows of ``incoming`` whose key no load other than ``load_id`` has stored."""
    stored = read_stored(spark, warehouse, name)
    if stored is None:
        return incoming
    others = stored.filter(F.col(LOAD_COLUMN) != F.lit(load_id)).select(*key)
    return incoming.join(others, list(key), "left_anti")


def insert_if_absent(spark: SparkSession, warehouse: str, name: str, incoming: DataFrame,
                     key: list[str] | tuple[str, ...], load_id: str) -> DataFrame:
    """Store rows of ``incoming`` whose key no other load stored, as load ``load_id``.

    ``incoming`` must already hold one row per key (the winner of its load).
    Returns the rows that this load has stored, read back from the table.
    """
    (absent_rows(spark, warehouse, name, incoming, key, load_id).withColumn(LOAD_COLUMN, F.lit(load_id))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_COLUMN)
     .parquet(table_path(warehouse, name)))
    return read_load(spark, warehouse, name, incoming.schema, load_id)


def read_load(spark: SparkSession, warehouse: str, name: str, schema: StructType, load_id: str) -> DataFrame:
    """The rows that one load has stored; with ``schema`` stated, a table without any rows can be read too."""
    table = spark.read.schema(StructType([*schema.fields, StructField(LOAD_COLUMN, StringType())])).parquet(table_path(warehouse, name))
    return table.filter(F.col(LOAD_COLUMN) == F.lit(load_id)).drop(LOAD_COLUMN)


def rows_in_load(spark: SparkSession, warehouse: str, name: str, load_id: str) -> int:
    stored = read_stored(spark, warehouse, name)
    if stored is None:
        return 0
    return stored.filter(F.col(LOAD_COLUMN) == F.lit(load_id)).count()


def replace_table(df: DataFrame, warehouse: str, name: str) -> str:
    """Write ``df`` as the whole table, replacing an earlier run's rows."""
    path = table_path(warehouse, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_batch(df: DataFrame, warehouse: str, name: str, load_id: str | int) -> None:
    """Write one stream increment as partition ``load_id``; a replay rewrites the same rows.

    Tables that several streams write to need ids that tell the streams apart.
    """
    (df.withColumn(LOAD_COLUMN, F.lit(load_id))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_COLUMN)
     .parquet(table_path(warehouse, name)))
