"""The star as a named database, so that any SQL user can query it.

The database's own folder is the warehouse: each star table is a catalog table
over its folder there, and the quarterly report is a stored view.  They last as
long as the session's catalog does, which a Hive metastore makes permanent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.reports import create_store_quarterly_view
from tillstar.plans.star import STAR_SCHEMAS, TABLE_ORDER, load_star
from tillstar.session import fresh_dir
from tillstar.sources import tables
from tillstar.sources import warehouse as wh

QUARTERLY_VIEW = "store_quarterly_sales"


def create_database(spark: SparkSession, database: str, location: str) -> str:
    """Create the database, its six tables and the view where absent; return the warehouse folder.

    ``location`` is used only for a database that does not exist yet.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    warehouse = spark.catalog.getDatabase(database).locationUri
    for name in TABLE_ORDER:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({STAR_SCHEMAS[name]}, {wh.LOAD_COLUMN} string) "
                  f"USING parquet PARTITIONED BY ({wh.LOAD_COLUMN}) LOCATION '{wh.table_path(warehouse, name)}'")
    create_store_quarterly_view(spark, warehouse, QUARTERLY_VIEW, database)
    return warehouse


def load_database(spark: SparkSession, staging: DataFrame, database: str, load_id: str) -> None:
    """Load staging into the database's star and make the new rows visible by table name.

    Repeating a load rewrites its files, so sessions that read them before have
    to ``REFRESH TABLE``.
    """
    load_star(spark, staging, spark.catalog.getDatabase(database).locationUri, load_id, summarize=False)
    for name in TABLE_ORDER:
        spark.sql(f"MSCK REPAIR TABLE `{database}`.{name}")
        spark.catalog.refreshTable(f"`{database}`.{name}")


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of each table and of the view: its type, the object's rows and the column's nulls."""
    parts = []
    for name in (*TABLE_ORDER, QUARTERLY_VIEW):
        df = spark.table(f"`{database}`.{name}").drop(wh.LOAD_COLUMN)
        counts = df.agg(F.count("*").alias("row_count"),
                        *(F.count_if(F.col(c).isNull()).alias(c) for c in df.columns))
        columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"),
                                     F.col(c).alias("null_count")) for c, kind in df.dtypes))
        parts.append(counts.select("row_count", F.inline(columns)).select(
            F.lit(name).alias("object_name"), F.lit("view" if name == QUARTERLY_VIEW else "table").alias("object_type"),
            "column_name", "data_type", "row_count", "null_count"))
    return reduce(DataFrame.unionByName, parts)


def run_warehouse_catalog(spark: SparkSession, data_dir: str, database: str = "datawarehouse") -> DataFrame:
    """Set up the database, load staging into it and list what SQL users find there."""
    create_database(spark, database, fresh_dir(spark, database))
    load_database(spark, tables.staging_backlog(spark, data_dir), database, load_id="backlog")
    return describe_database(spark, database)
