"""Input tables stored as Parquet, one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines (raw field text plus file name, line number and arrival)."""
    return read_table(spark, data_dir, "txn_feed")


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_master")


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_master")


def staging_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales appended by earlier runs (denormalised staging)."""
    return read_table(spark, data_dir, "staging_backlog")
