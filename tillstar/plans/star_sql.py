"""Reference SQL of the star, for checking the Spark jobs against an independent engine.

The text builds the six star tables from ``staging_backlog`` with window
ranking (the Spark jobs use grouped struct minima instead), so a report's
reference SQL is this prefix followed by the report's own SELECT.
"""

# The leading yyyy-m-d of a text after spaces, as a date; NULL if absent or not a real day.
def date_sql(col: str) -> str:
    pattern = "'^ *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})'"
    y = f"regexp_extract({col}, {pattern}, 1)"
    m = f"lpad(regexp_extract({col}, {pattern}, 2), 2, '0')"
    d = f"lpad(regexp_extract({col}, {pattern}, 3), 2, '0')"
    return f"TRY_CAST({y} || '-' || {m} || '-' || {d} AS DATE)"


_ORDER = ", ".join(["order_id"] + [f"{c} NULLS FIRST" for c in (
    "order_date", "product_name", "product_price", "product_id", "quantity", "customer_id",
    "customer_name", "gender", "supplier_id", "supplier_name", "store_id", "store_name", "time_id",
    "total_sale")])

STAR_FROM_STAGING_SQL = f"""
WITH stg AS (SELECT DISTINCT * FROM staging_backlog),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_id, product_id ORDER BY {_ORDER}) AS rn_fact,
    row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER}) AS rn_time,
    row_number() OVER (PARTITION BY product_id ORDER BY {_ORDER}) AS rn_product,
    row_number() OVER (PARTITION BY customer_id ORDER BY {_ORDER}) AS rn_customer,
    row_number() OVER (PARTITION BY supplier_id ORDER BY {_ORDER}) AS rn_supplier,
    row_number() OVER (PARTITION BY store_id ORDER BY {_ORDER}) AS rn_store
  FROM stg),
fact_sales AS (
  SELECT order_id, product_id, customer_id, store_id, supplier_id,
         CAST(total_sale AS DECIMAL(18,2)) AS sales, quantity
  FROM ranked WHERE rn_fact = 1),
dim_time AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(time_id, '[0-9]+') THEN COALESCE(TRY_CAST(time_id AS BIGINT), 0)
              ELSE 0 END AS time_id,
         {date_sql('order_date')} AS order_date
  FROM ranked WHERE rn_time = 1),
dim_product AS (
  SELECT product_id, COALESCE(product_name, '') AS product_name,
         CAST(product_price AS DECIMAL(12,2)) AS product_price, quantity
  FROM ranked WHERE rn_product = 1),
dim_customer AS (
  SELECT customer_id, COALESCE(customer_name, '') AS customer_name, COALESCE(gender, '') AS gender
  FROM ranked WHERE rn_customer = 1),
dim_supplier AS (
  SELECT supplier_id, COALESCE(supplier_name, '') AS supplier_name FROM ranked WHERE rn_supplier = 1),
dim_store AS (
  SELECT store_id, COALESCE(store_name, '') AS store_name FROM ranked WHERE rn_store = 1),
dated AS (
  SELECT f.*, t.order_date FROM fact_sales f JOIN dim_time t USING (order_id))
"""
