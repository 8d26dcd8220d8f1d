"""Streams over the order feed: late rows, status changes, restarts and replays.

The feed rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from salescope import schemas
from salescope.operators.versions import current_orders
from salescope.plans import trend_analyses as TA
from salescope.streaming import order_streams as ST

import sales_fixture


def row(oid, day, status, revenue, loaded_hour, rep=1, product=1):
    rev = None if revenue is None else Decimal(revenue)
    return (
        oid, dt.date.fromisoformat(day), 1, rep, product, status, 1, None, rev,
        Decimal("1.00"), None if rev is None else rev - Decimal("1.00"), 1, "North",
        dt.datetime(2025, 1, 1) + dt.timedelta(hours=loaded_hour),
    )


FILE_1 = [row("A", "2024-01-10", "Pending", "100", 1), row("B", "2024-02-03", "Completed", "50", 2), row(None, "2024-02-04", "Completed", "9", 3)]
FILE_2 = [row("A", "2024-01-10", "Completed", "100", 10), row("B", "2024-02-03", "Cancelled", "50", 11), row("D", "2024-02-20", " completed ", None, 12)]
FILE_3 = [
    row("C", "2023-11-30", "COMPLETED", "70", 20),          # arrives long after its order date
    row("A", "2024-01-10", "Pending", "100", 5),            # an older version arriving late
    row("C", "2023-11-30", "COMPLETED", "70", 20),          # an exact re-sent copy
    row("D", "2024-02-20", "Completed", "30", 21, rep=9),   # unknown rep
]


def write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.SALES_ORDERS).coalesce(1).write.parquet(f"{folder}/{name}")


def test_monthly_stream_retracts_and_counts_late_rows_once(spark, scratch):
    feed_dir, out = f"{scratch}/feed", f"{scratch}/out"
    write_file(spark, feed_dir, "f1", FILE_1)
    run = lambda: ST.start_monthly_completed_stream(
        ST.order_feed_stream(spark, f"{feed_dir}/*", 1), f"{out}/sink", f"{out}/ck"
    ).awaitTermination()
    run()
    write_file(spark, feed_dir, "f2", FILE_2)
    write_file(spark, feed_dir, "f3", FILE_3)
    run()
    run()
    got = [tuple(r) for r in ST.read_monthly_completed(spark, f"{out}/sink").collect()]
    everything = spark.createDataFrame(FILE_1 + FILE_2 + FILE_3, schemas.SALES_ORDERS)
    want = [tuple(r) for r in TA.monthly_completed_revenue(current_orders(everything)).collect()]
    assert got == want
    assert got == [(dt.date(2023, 11, 1), Decimal("70.00")), (dt.date(2024, 1, 1), Decimal("100.00")), (dt.date(2024, 2, 1), Decimal("30.00"))]


def test_monthly_stream_in_continuous_mode(spark, scratch):
    feed_dir, out = f"{scratch}/feed", f"{scratch}/out"
    write_file(spark, feed_dir, "f1", FILE_1 + FILE_2)
    query = ST.start_monthly_completed_stream(
        ST.order_feed_stream(spark, f"{feed_dir}/*"), f"{out}/sink", f"{out}/ck", available_now=False, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_file(spark, feed_dir, "f3", FILE_3)
        query.processAllAvailable()
    finally:
        query.stop()
    got = [tuple(r) for r in ST.read_monthly_completed(spark, f"{out}/sink").collect()]
    assert got == [(dt.date(2023, 11, 1), Decimal("70.00")), (dt.date(2024, 1, 1), Decimal("100.00")), (dt.date(2024, 2, 1), Decimal("30.00"))]


def test_monthly_stream_merges_the_state_once_per_micro_batch(spark, scratch):
    feed_dir, out = f"{scratch}/feed", f"{scratch}/out"
    run = lambda: ST.start_monthly_completed_stream(ST.order_feed_stream(spark, f"{feed_dir}/*"), f"{out}/sink", f"{out}/ck")
    months = lambda: [tuple(r) for r in ST.read_monthly_completed(spark, f"{out}/sink").collect()]
    # Neither micro-batch has an order that counts in a month; the second has no order number at all.
    files = {"f1": [row("A", "2024-01-10", "Pending", "100", 1), row("B", "2024-02-03", None, "50", 2)], "f2": [row(None, "2024-02-04", "Completed", "9", 3)]}
    for (name, rows), updated in zip((files | {"f3": FILE_2}).items(), (2, 0, 3)):
        write_file(spark, feed_dir, name, rows)
        query = run()
        query.awaitTermination()
        assert sum(p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.stateOperators) == updated
        assert months() == ([] if name != "f3" else [(dt.date(2024, 1, 1), Decimal("100.00")), (dt.date(2024, 2, 1), None)])
