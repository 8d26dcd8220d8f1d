"""Structured Streaming jobs over the order feed.

``start_fct_sales_stream`` keeps the sales fact table current without any
streaming state: each micro-batch is staged, joined to the fixed rep and
product lookups and merged with the stored table, the latest version per order
winning, so late rows and newer versions find their place.  The result is the
table's next version under the micro-batch's id, and a replayed micro-batch is
skipped.

``start_monthly_completed_stream`` maintains monthly completed revenue.  It
needs retractions (an order completed later moves from nothing to its month;
a completed order later cancelled leaves it).  The state store keeps, per
order, the versions seen so far, each tagged with the micro-batch that
brought it; for the orders a micro-batch changed, the newest version before
the batch is retracted and the newest version after it added, all with
built-in array functions.  Each micro-batch folds its deltas into a new
version of the small monthly table, named by batch id; a batch whose version
already exists is skipped, which makes a replay after a restart exactly-once.

The monthly stream uses no watermark: late rows must never be dropped, so its
per-order state lives as long as the table does (use the RocksDB state store
provider for large feeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope import schemas
from salescope.functions import columns as C
from salescope.operators.versions import latest_per_key
from salescope.plans import models as M
from salescope.sources.versioned import VersionedTable
from salescope.streaming import storage


def order_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order feed read as a file stream (a folder or glob of Parquet files)."""
    reader = spark.readStream.schema(schemas.SALES_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _with_trigger(writer, available_now: bool, every: str | None):
    """Process what is there and stop (``available_now``), or run every ``every`` (e.g. '1 minute')."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every) if every else writer


# --------------------------------------------------------------- fact table


def fct_sales_sink(spark: SparkSession, sink: str, reps: DataFrame, products: DataFrame) -> VersionedTable:
    """The fact stream's sink: fact rows plus ``loaded_at``, latest per order."""
    empty = spark.createDataFrame([], schemas.SALES_ORDERS)
    staged = M.staged_order_rows(empty, keep=("loaded_at",))
    schema = M.fct_sales(staged, M.stage_reps(reps), M.stage_products(products), keep=("loaded_at",)).schema
    return VersionedTable(spark, sink, schema)


def start_fct_sales_stream(
    feed: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``sink`` holding fact rows of the latest order versions.

    Each micro-batch makes the sink's next version; one replayed after a
    restart is recognised by its id and skipped.
    """
    spark = feed.sparkSession
    stg_reps = M.stage_reps(reps)
    stg_products = M.stage_products(products)
    table = fct_sales_sink(spark, sink, reps, products)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if any(int(row.input) >= batch_id for row in table.applied().collect()):
            return
        staged = M.staged_order_rows(batch.where(F.col("order_id").isNotNull()), keep=("loaded_at",))
        rows = M.fct_sales(staged, stg_reps, stg_products, keep=("loaded_at",))
        table.write(latest_per_key(table.rows().unionByName(rows), ["order_id"], "loaded_at"), [str(batch_id)])

    writer = (
        feed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = _with_trigger(writer, available_now, every)
    return writer.start()


def read_fct_sales_sink(spark: SparkSession, sink: str, reps: DataFrame, products: DataFrame) -> DataFrame:
    """Current fact rows: the latest-loaded row per order."""
    return fct_sales_sink(spark, sink, reps, products).rows().select(*M.FCT_COLUMNS)


# --------------------------------------------------------------- monthly completed revenue


def order_version_lists(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: every version seen of each order, tagged with its micro-batch.

    In a streaming query ``current_timestamp()`` is the micro-batch's
    timestamp, so ``arrived`` tells which versions came in which micro-batch,
    and ``arrival`` is the micro-batch at hand.  Each version carries only what
    monthly completed revenue needs; exact copies arriving in one micro-batch
    are kept once.
    """
    arrival = F.unix_micros(F.current_timestamp())
    completed = C.is_status("status", C.COMPLETED) & F.col("order_date").isNotNull()
    version = F.struct(
        F.unix_micros("loaded_at").alias("ts"),
        arrival.alias("arrived"),
        C.month_start("order_date").alias("month"),
        completed.alias("counted"),
        (F.col("revenue") * 100).cast("long").alias("cents"),
    )
    tagged = feed.where(F.col("order_id").isNotNull()).select("order_id", version.alias("_version"))
    return tagged.groupBy("order_id").agg(F.collect_set("_version").alias("versions")).withColumn("arrival", arrival)


def contribution_deltas(changed: DataFrame) -> DataFrame:
    """(arrival, month, d_cents, d_priced, d_orders) deltas of the orders a micro-batch changed.

    The newest version overall replaces the newest version seen before this
    micro-batch: its contribution is retracted and the new one added.  A
    version older than what was already seen changes nothing.  An order that
    changes no month gives a row without a month, so the arrival is never lost.
    """
    new = F.array_max("versions")
    old = F.array_max(F.filter("versions", lambda v: v["arrived"] != F.col("arrival")))
    moved = old.isNull() | (new["ts"] > old["ts"])

    def part(v, sign):
        return F.struct(
            v["month"].alias("month"),
            (F.coalesce(v["cents"], F.lit(0)) * sign).alias("d_cents"),
            (v["cents"].isNotNull().cast("long") * sign).alias("d_priced"),
            F.lit(sign).cast("long").alias("d_orders"),
        )

    retract = F.when(moved & old.isNotNull() & old["counted"], part(old, -1))
    add = F.when(moved & new["counted"], part(new, 1))
    return changed.select("arrival", F.explode_outer(F.array_compact(F.array(retract, add))).alias("d")).select("arrival", "d.*")


def _committed_versions(spark: SparkSession, sink: str) -> list[tuple[int, int, str]]:
    """(batch id, batch arrival, folder name) of every committed monthly table version."""
    out = []
    for name in storage.child_names(spark, sink):
        if name.startswith("v=") and storage.committed(spark, f"{sink}/{name}"):
            batch, arrival = name[2:].split("-t=")
            out.append((int(batch), int(arrival), name))
    return sorted(out)


def start_monthly_completed_stream(
    feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True, every: str | None = None
) -> StreamingQuery:
    """Start the stream that keeps versions of the monthly completed revenue table in ``sink``.

    Each micro-batch writes ``v=<batch id>-t=<batch arrival>``: the previous
    version plus this batch's deltas.  The folder names record which
    arrivals are already counted, so two micro-batches with one arrival are
    noticed; a replayed batch whose version exists is skipped.
    """
    spark = feed.sparkSession

    def fold_batch(changed: DataFrame, batch_id: int) -> None:
        versions = _committed_versions(spark, sink)
        if any(b == batch_id for b, _, _ in versions):
            return
        # One row per month.  Kept, as every action on `changed` would merge the orders' state again.
        kept = contribution_deltas(changed).groupBy("arrival", "month").agg(
            F.sum("d_cents").alias("cents"), F.sum("d_priced").alias("priced"), F.sum("d_orders").alias("orders")
        ).persist()
        try:
            row = kept.select("arrival").first()
            if row is None:
                return
            arrival = row.arrival
            if any(a == arrival for _, a, _ in versions):
                raise RuntimeError(f"micro-batch {batch_id}: an earlier one has the same arrival {arrival}")
            deltas = kept.where(F.col("month").isNotNull()).drop("arrival")
            if versions:
                previous = spark.read.parquet(f"{sink}/{versions[-1][2]}")
                deltas = previous.unionByName(deltas).groupBy("month").agg(
                    F.sum("cents").alias("cents"), F.sum("priced").alias("priced"), F.sum("orders").alias("orders")
                )
            deltas.coalesce(1).write.mode("errorifexists").parquet(f"{sink}/v={batch_id:012d}-t={arrival}")
        finally:
            kept.unpersist()

    writer = (
        order_version_lists(feed)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fold_batch)
    )
    writer = _with_trigger(writer, available_now, every)
    return writer.start()


def read_monthly_completed(spark: SparkSession, sink: str) -> DataFrame:
    """Months with at least one completed current order and their completed revenue."""
    versions = _committed_versions(spark, sink)
    if not versions:
        return spark.createDataFrame([], "month date, completed_revenue decimal(22,2)")
    table = spark.read.parquet(f"{sink}/{versions[-1][2]}").where(F.col("orders") > 0)
    revenue = F.when(F.col("priced") > 0, (F.col("cents").cast("decimal(24,0)") / 100).cast(C.MONEY_TOTAL))
    return table.select("month", revenue.cast(C.MONEY_TOTAL).alias("completed_revenue")).orderBy("month")
