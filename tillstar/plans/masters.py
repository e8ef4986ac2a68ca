"""Checks of the master extracts and of names and prices carried in staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.snapshot import product_snapshot
from tillstar.schemas import PRICE
from tillstar.sources import tables


def _rule_rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
    return counts.selectExpr(f"'{table}' AS table_name", f"stack({len(rules)}, {stack}) AS (rule, violations)")


def _padded(col: str):
    c = F.col(col)
    return c.startswith(" ") | c.endswith(" ")


def master_quality(customer_master: DataFrame, product_master: DataFrame) -> DataFrame:
    """Rule violations in both master extracts; every rule is reported, 0 when clean."""
    parts = []
    for table, df, key, name, rules in (
        ("customer_master", customer_master, "customer_id", "customer_name", {
            "gender_not_f_or_m": ~F.coalesce(F.col("gender").isin("F", "M"), F.lit(False))}),
        ("product_master", product_master, "productID", "productName", {
            "null_price": F.col("productPrice").isNull(),
            "negative_price": F.col("productPrice") < 0,
            "null_supplier_name": F.col("supplierName").isNull(),
            "null_store_name": F.col("storeName").isNull()}),
    ):
        row_rules = {"null_key": F.col(key).isNull(), "null_name": F.col(name).isNull(),
                     "padded_name": _padded(name), **rules}
        counts = df.agg(*[F.count_if(cond).alias(r) for r, cond in row_rules.items()])
        dup = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.count_if(F.col("n") > 1).alias("duplicate_key")))
        names = ["null_key", "duplicate_key", "null_name", "padded_name", *rules]
        parts.append(_rule_rows(table, counts.crossJoin(dup), names))
    return reduce(DataFrame.unionByName, parts)


def price_drift(staging: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per product in staging and the master snapshot: staged prices against the current one."""
    current = product_snapshot(product_master).select(
        "product_id", F.col("product_price").alias("current_price"))
    staged = staging.select("product_id", F.col("product_price").cast(PRICE).alias("price"))
    return (staged.join(current, "product_id")
            .groupBy("product_id", "current_price")
            .agg(F.count(F.lit(1)).alias("staged_rows"),
                 F.count_if(~F.col("price").eqNullSafe(F.col("current_price"))).alias("drifted_rows"),
                 F.min("price").alias("min_staged_price"),
                 F.max("price").alias("max_staged_price")))


def supplier_price_drift(staging: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per supplier, how many staged lines carry another price than the product has now."""
    current = product_snapshot(product_master).select("product_id", F.col("product_price").alias("current_price"))
    drifted = ~F.col("product_price").cast(PRICE).eqNullSafe(F.col("current_price"))
    staged = staging.select("product_id", "supplier_id", "product_price").join(current, "product_id")
    return (staged.groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("staged_rows"), F.count_if(drifted).alias("drifted_rows"))
            .withColumn("drift_share", F.col("drifted_rows") / F.col("staged_rows")))


def price_history(product_master: DataFrame) -> DataFrame:
    """Products whose price took two or more values across extracts: first, last and change."""
    priced = product_master.filter(F.col("productID").isNotNull() & F.col("productPrice").isNotNull())
    per_product = priced.groupBy(F.col("productID").alias("product_id")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("productPrice").alias("distinct_prices"),
        F.min(F.struct("extracted_at", "productPrice")).alias("first"),
        F.max(F.struct("extracted_at", "productPrice")).alias("last"))
    first = F.col("first.productPrice").cast(PRICE)
    last = F.col("last.productPrice").cast(PRICE)
    change = F.when(first != 0, (last.cast("double") - first.cast("double")) / first.cast("double") * 100)
    return (per_product.filter(F.col("distinct_prices") >= 2)
            .select("product_id", "versions", "distinct_prices", first.alias("first_price"),
                    last.alias("last_price"), change.alias("change_pct")))


def name_variants(staging: DataFrame) -> DataFrame:
    """Store, supplier and product ids carried under two or more exact spellings in staging."""
    parts = []
    for entity, id_col, name_col in (("store", "store_id", "store_name"),
                                     ("supplier", "supplier_id", "supplier_name"),
                                     ("product", "product_id", "product_name")):
        pairs = (staging.filter(F.col(name_col).isNotNull())
                 .select(F.col(id_col).alias("id"), F.col(name_col).alias("name")).distinct())
        per_id = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("variants"),
                                         F.sort_array(F.collect_list("name")).alias("names"))
        parts.append(per_id.filter(F.col("variants") >= 2)
                     .select(F.lit(entity).alias("entity"), "id", "variants", "names"))
    return reduce(DataFrame.unionByName, parts)


def run_master_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_quality(tables.customer_master(spark, data_dir), tables.product_master(spark, data_dir))


def run_staging_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_drift(tables.staging_backlog(spark, data_dir), tables.product_master(spark, data_dir))


def run_supplier_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_price_drift(tables.staging_backlog(spark, data_dir), tables.product_master(spark, data_dir))


def run_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_history(tables.product_master(spark, data_dir))


def run_dimension_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_variants(tables.staging_backlog(spark, data_dir))


# Reference SQL (DuckDB dialect).

MASTER_QUALITY_REPORT_SQL = """
WITH c AS (SELECT * FROM customer_master), p AS (SELECT * FROM product_master),
cd AS (SELECT COUNT(*) AS n FROM (SELECT customer_id FROM c WHERE customer_id IS NOT NULL
                                  GROUP BY 1 HAVING COUNT(*) > 1)),
pd AS (SELECT COUNT(*) AS n FROM (SELECT productID FROM p WHERE productID IS NOT NULL
                                  GROUP BY 1 HAVING COUNT(*) > 1))
SELECT 'customer_master' AS table_name, 'null_key' AS rule, (SELECT COUNT(*) FROM c WHERE customer_id IS NULL) AS violations
UNION ALL SELECT 'customer_master', 'duplicate_key', (SELECT n FROM cd)
UNION ALL SELECT 'customer_master', 'null_name', (SELECT COUNT(*) FROM c WHERE customer_name IS NULL)
UNION ALL SELECT 'customer_master', 'padded_name', (SELECT COUNT(*) FROM c WHERE customer_name LIKE ' %' OR customer_name LIKE '% ')
UNION ALL SELECT 'customer_master', 'gender_not_f_or_m', (SELECT COUNT(*) FROM c WHERE gender IS NULL OR gender NOT IN ('F', 'M'))
UNION ALL SELECT 'product_master', 'null_key', (SELECT COUNT(*) FROM p WHERE productID IS NULL)
UNION ALL SELECT 'product_master', 'duplicate_key', (SELECT n FROM pd)
UNION ALL SELECT 'product_master', 'null_name', (SELECT COUNT(*) FROM p WHERE productName IS NULL)
UNION ALL SELECT 'product_master', 'padded_name', (SELECT COUNT(*) FROM p WHERE productName LIKE ' %' OR productName LIKE '% ')
UNION ALL SELECT 'product_master', 'null_price', (SELECT COUNT(*) FROM p WHERE productPrice IS NULL)
UNION ALL SELECT 'product_master', 'negative_price', (SELECT COUNT(*) FROM p WHERE productPrice < 0)
UNION ALL SELECT 'product_master', 'null_supplier_name', (SELECT COUNT(*) FROM p WHERE supplierName IS NULL)
UNION ALL SELECT 'product_master', 'null_store_name', (SELECT COUNT(*) FROM p WHERE storeName IS NULL)
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH p AS (SELECT * FROM product_master WHERE productID IS NOT NULL AND productPrice IS NOT NULL),
ranked AS (
  SELECT productID, productPrice,
         row_number() OVER (PARTITION BY productID ORDER BY extracted_at, productPrice) AS rf,
         row_number() OVER (PARTITION BY productID ORDER BY extracted_at DESC, productPrice DESC) AS rl
  FROM p),
agg AS (SELECT productID, COUNT(*) AS versions, COUNT(DISTINCT productPrice) AS distinct_prices
        FROM p GROUP BY 1)
SELECT a.productID AS product_id, a.versions, a.distinct_prices,
       CAST(f.productPrice AS DECIMAL(12,2)) AS first_price, CAST(l.productPrice AS DECIMAL(12,2)) AS last_price,
       CASE WHEN f.productPrice <> 0 THEN (CAST(l.productPrice AS DOUBLE) - CAST(f.productPrice AS DOUBLE))
            / CAST(f.productPrice AS DOUBLE) * 100 END AS change_pct
FROM agg a JOIN ranked f ON f.productID = a.productID AND f.rf = 1
JOIN ranked l ON l.productID = a.productID AND l.rl = 1
WHERE a.distinct_prices >= 2
"""

STAGING_PRICE_DRIFT_SQL = """
WITH cur AS (
  SELECT productID AS product_id, CAST(COALESCE(productPrice, 0) AS DECIMAL(12,2)) AS current_price FROM (
    SELECT *, row_number() OVER (PARTITION BY productID ORDER BY extracted_at DESC,
             productPrice DESC NULLS LAST, productName DESC NULLS LAST) AS rn
    FROM product_master WHERE productID IS NOT NULL) WHERE rn = 1),
s AS (SELECT product_id, CAST(product_price AS DECIMAL(12,2)) AS price FROM staging_backlog)
SELECT s.product_id, c.current_price, COUNT(*) AS staged_rows,
       COUNT(*) FILTER (WHERE s.price IS DISTINCT FROM c.current_price) AS drifted_rows,
       MIN(s.price) AS min_staged_price, MAX(s.price) AS max_staged_price
FROM s JOIN cur c USING (product_id)
GROUP BY 1, 2
"""

SUPPLIER_PRICE_DRIFT_SQL = """
WITH cur AS (
  SELECT productID AS product_id, CAST(COALESCE(arg_max(productPrice, (extracted_at, COALESCE(productPrice, -1e9))), 0)
                                       AS DECIMAL(12,2)) AS price
  FROM (SELECT *, MAX(extracted_at) OVER (PARTITION BY productID) AS newest FROM product_master)
  WHERE productID IS NOT NULL AND extracted_at = newest GROUP BY 1)
SELECT s.supplier_id, COUNT(*) AS staged_rows,
       COUNT(*) FILTER (WHERE CAST(s.product_price AS DECIMAL(12,2)) <> c.price) AS drifted_rows,
       COUNT(*) FILTER (WHERE CAST(s.product_price AS DECIMAL(12,2)) <> c.price) / COUNT(*) AS drift_share
FROM staging_backlog s JOIN cur c USING (product_id) GROUP BY 1
"""

DIMENSION_NAME_VARIANTS_SQL = """
WITH v AS (
  SELECT 'store' AS entity, store_id AS id, store_name AS name FROM staging_backlog WHERE store_name IS NOT NULL
  UNION SELECT 'supplier', supplier_id, supplier_name FROM staging_backlog WHERE supplier_name IS NOT NULL
  UNION SELECT 'product', product_id, product_name FROM staging_backlog WHERE product_name IS NOT NULL)
SELECT entity, id, COUNT(*) AS variants, list_sort(list(name)) AS names
FROM v GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
