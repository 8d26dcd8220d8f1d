"""Bringing the distributor export into the sales model: names become keys, the rest goes to review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope import schemas
from salescope.operators import cleaning as CL

KEYS = {"customer_id": "customer_name", "rep_id": "sales_rep", "product_id": "product"}


def name_key(name: str | Column) -> Column:
    """A name as it is compared: white space made single, outer spaces gone, lower case; blank is NULL."""
    return F.nullif(F.lower(CL.clean_text(name)), F.lit(""))


def unique_names(table: DataFrame, key: str, name: str) -> DataFrame:
    """`name_key` and key of every name that only one row bears; a namesake's key is never guessed."""
    return (
        table.select(name_key(name).alias("_name"), key).where("_name is not null")
        .groupBy("_name").agg(F.count(F.lit(1)).alias("_rows"), F.min(key).alias(key)).where("_rows = 1").drop("_rows")
    )


def match_distributor_orders(export: DataFrame, customers: DataFrame, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Distributor orders with customer, rep and product keys found by name.

    Rows equal in all columns count once; corrected re-sends differ and all stay.
    `matched` is true when all three keys were found.  Reps and products are
    fixed lists and broadcast; customers grow with the export and are joined by
    a shuffle on the name.
    """
    tables = {
        "customer_id": unique_names(customers, "customer_id", "name"),
        "rep_id": unique_names(reps, "rep_id", "rep_name"),
        "product_id": unique_names(products, "product_id", "product_name"),
    }
    rows = export.select(*schemas.DISTRIBUTOR_ORDERS.fieldNames()).dropDuplicates()
    for key, column in KEYS.items():
        rows = rows.withColumn("_name", name_key(column)).join(tables[key], "_name", "left").drop("_name")
    found = F.col("customer_id").isNotNull() & F.col("rep_id").isNotNull() & F.col("product_id").isNotNull()
    return rows.select(
        "order_ref", CL.infer_date("order_date").alias("order_date"), *KEYS,
        CL.parse_currency("net_total").alias("net_total"), found.alias("matched"))


def store_by_outcome(matched: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write matched orders and those to review as two tables in one pass; return both.

    They lie under `folder` as `matched=true` and `matched=false`.
    """
    matched.write.partitionBy("matched").parquet(folder)
    stored = matched.sparkSession.read.schema(matched.schema).parquet(folder)
    return stored.where("matched"), stored.where("not matched")


# The same names and forms in DuckDB's terms.
_WHITE = r"[\s\x0b\x1c-\x1f\x85\p{Z}]+"


def _name_key(column: str) -> str:
    return f"nullif(lower(trim(regexp_replace({column}, '{_WHITE}', ' ', 'g'), ' ')), '')"


def _unique(table: str, key: str, name: str) -> str:
    return f"(SELECT {_name_key(name)} AS k, min({key}) AS {key} FROM {table} WHERE {_name_key(name)} IS NOT NULL GROUP BY 1 HAVING count(*) = 1)"


INFER_DATE_SQL = f"""
CASE WHEN regexp_full_match(trimmed, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?')
     THEN CAST(try_strptime(regexp_extract(trimmed, '^[0-9-]+'), '%Y-%m-%d') AS DATE)
     WHEN regexp_full_match(trimmed, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(trimmed, '%d/%m/%Y') AS DATE)
     WHEN regexp_full_match(trimmed, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN CAST(try_strptime(trimmed, '%d-%m-%Y') AS DATE) END"""
TRIMMED_SQL = f"regexp_replace(order_date, '^{_WHITE}|{_WHITE}$', '', 'g')"

LOAD_DISTRIBUTOR_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM distributor_orders), t AS (SELECT *, {TRIMMED_SQL} AS trimmed FROM d)
SELECT order_ref, {INFER_DATE_SQL} AS order_date, customer_id, rep_id, product_id,
       TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(net_total, '[^0-9.\\-]', '', 'g'), '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                     THEN regexp_replace(net_total, '[^0-9.\\-]', '', 'g') END AS DOUBLE) AS net_total,
       customer_id IS NOT NULL AND rep_id IS NOT NULL AND product_id IS NOT NULL AS matched
FROM t LEFT JOIN {_unique('customers', 'customer_id', 'name')} c ON c.k = {_name_key('customer_name')}
LEFT JOIN {_unique('reps', 'rep_id', 'rep_name')} r ON r.k = {_name_key('sales_rep')}
LEFT JOIN {_unique('products', 'product_id', 'product_name')} p ON p.k = {_name_key('product')}"""

INFER_DATE_COLUMN_SQL = f"SELECT order_ref, {INFER_DATE_SQL} AS order_date FROM (SELECT *, {TRIMMED_SQL} AS trimmed FROM distributor_orders)"
