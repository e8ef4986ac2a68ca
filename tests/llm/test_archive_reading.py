"""Archives are read by several tasks."""

from pyspark.sql import functions as F

from tillstar.llm.web_archives import read_archives, write_archives


def test_archives_are_read_side_by_side(spark, scratch):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://site.example/").alias("url"),
                                    F.repeat(F.col("id").cast("string"), 50).alias("html")).repartition(12)
    archives = write_archives(pages, f"file://{scratch}/archives")
    records = read_archives(archives, f"file://{scratch}/archives")
    assert archives.count() == 12
    assert records.select(F.spark_partition_id()).distinct().count() > 6
    assert records.agg(F.count("*"), F.sum("page_id")).first() == (400, sum(range(400)))
