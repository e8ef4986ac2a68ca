"""Tables written between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs at most the
    step that was running, and nothing upstream is computed twice.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
