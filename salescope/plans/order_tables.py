"""Lasting tables made from the order feed: each order's current version, and its full history.

The feed adds files; every update reads the new ones only.  Both merges give the same table for any
split of the feed into updates and in any order, so a run that was cut off or repeated does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType, TimestampType

from salescope import schemas
from salescope.functions import columns as C
from salescope.functions import sqltext as S
from salescope.operators.versions import latest_per_key
from salescope.sources.versioned import VersionedTable, update_from_feed

CURRENT_ORDERS = StructType([*schemas.SALES_ORDERS.fields, StructField("order_month", DateType())])
ORDER_HISTORY = StructType([
    *schemas.SALES_ORDERS.fields[:-1],
    StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()), StructField("is_current", BooleanType()),
])


# --------------------------------------------------------------- current orders


def current_orders_table(spark: SparkSession, root: str) -> VersionedTable:
    """One row per order, in partitions by the month of its order date."""
    return VersionedTable(spark, root, CURRENT_ORDERS, ["order_month"])


def merge_current(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """The latest loaded version of every order in either input; an order whose date changed moves to its new month."""
    new = feed.where(F.col("order_id").isNotNull()).select(*schemas.ORDER_COLUMNS)
    both = stored.select(*schemas.ORDER_COLUMNS).unionByName(new)
    return latest_per_key(both, ["order_id"], "loaded_at").withColumn("order_month", C.month_start("order_date"))


def update_current_orders(spark: SparkSession, root: str, feed_path: str) -> DataFrame:
    """Apply the feed's new files to the current-orders table at `root` and return all its rows."""
    rows = update_from_feed(current_orders_table(spark, root), feed_path, schemas.SALES_ORDERS, merge_current)
    return rows.select(*schemas.ORDER_COLUMNS)


def orders_dated(rows: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows of the current-orders table with an order date from `start` to `end`, both included.

    Only the months of the range are read.  Without any limit all rows stay, also those without a date.
    """
    day, month = F.col("order_date"), F.col("order_month")
    if start is not None:
        first = F.lit(start).cast("date")
        rows = rows.where((day >= first) & (month >= F.trunc(first, "month")))
    if end is not None:
        last = F.lit(end).cast("date")
        rows = rows.where((day <= last) & (month <= last))
    return rows.select(*schemas.ORDER_COLUMNS)


CURRENT_ORDERS_TABLE_SQL = S.with_current("SELECT * FROM current_orders")


# --------------------------------------------------------------- order history


def order_history(versions: DataFrame) -> DataFrame:
    """Every order version with the time span in which it was the valid one.

    `versions` has the feed's columns.  Rows equal in `order_id` and `loaded_at` are copies and count
    once; rows without an order id are left out.  Each version holds until the next one was loaded.
    """
    once = versions.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id", "loaded_at"])
    following = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    return once.select(
        *schemas.ORDER_COLUMNS[:-1], F.col("loaded_at").alias("valid_from"), following.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """History with new versions in their places: a late one splits the span that it falls into."""
    known = stored.withColumnRenamed("valid_from", "loaded_at").select(*schemas.ORDER_COLUMNS)
    return order_history(known.unionByName(feed.select(*schemas.ORDER_COLUMNS)))


def update_order_history(spark: SparkSession, root: str, feed_path: str) -> DataFrame:
    """Apply the feed's new files to the order history at `root` and return it."""
    return update_from_feed(VersionedTable(spark, root, ORDER_HISTORY), feed_path, schemas.SALES_ORDERS, merge_history)


ORDER_HISTORY_SQL = f"""
WITH v AS (
    SELECT DISTINCT ON (order_id, loaded_at) * FROM sales_orders WHERE order_id IS NOT NULL
), s AS (
    SELECT {", ".join(schemas.ORDER_COLUMNS[:-1])}, loaded_at AS valid_from,
           lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to
    FROM v
)
SELECT *, valid_to IS NULL AS is_current FROM s"""
