"""Lasting order tables: any split and order of the feed gives the same rows, and nothing new writes nothing.

The feed rows are made up for the tests."""

import datetime as dt
import itertools
import os
import time

import pytest

from salescope import schemas
from salescope.operators.versions import current_orders
from salescope.plans import order_tables as OT
from salescope.streaming import storage

from test_streaming import FILE_1, FILE_2, FILE_3, row

FILES = [FILE_1, FILE_2, FILE_3 + [row("A", "2024-03-02", "Completed", "100", 30)]]


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, schemas.SALES_ORDERS).coalesce(1).write.mode("append").parquet(folder)


def texts(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_history_does_not_depend_on_the_order_of_loads(spark, scratch, order):
    for i in order:
        add_file(spark, f"{scratch}/feed", FILES[i])
        history = OT.update_order_history(spark, f"{scratch}/history", f"{scratch}/feed")
    everything = spark.createDataFrame(sum(FILES, []), schemas.SALES_ORDERS)
    assert texts(history) == texts(OT.order_history(everything).select(history.columns))
    spans = {}
    for r in history.orderBy("valid_from").collect():
        spans.setdefault(r.order_id, []).append((r.valid_from, r.valid_to, r.is_current))
    assert [s[0].hour for s in spans["A"]] == [1, 5, 10, 6]
    for versions in spans.values():
        assert [v[2] for v in versions] == [False] * (len(versions) - 1) + [True]
        assert all(a[1] == b[0] for a, b in zip(versions, versions[1:])) and versions[-1][1] is None


def test_an_unchanged_feed_writes_nothing(spark, scratch):
    add_file(spark, f"{scratch}/feed", FILE_1)
    update = lambda: OT.update_current_orders(spark, f"{scratch}/current", f"{scratch}/feed")
    first = texts(update())
    assert texts(update()) == first and len(storage.child_names(spark, f"{scratch}/current")) == 1
    add_file(spark, f"{scratch}/feed", FILE_2)
    assert texts(update()) != first and len(storage.child_names(spark, f"{scratch}/current")) == 2


def test_a_moved_order_appears_once_and_ranges_adjoin(spark, scratch):
    for rows in FILES:
        add_file(spark, f"{scratch}/feed", rows)
        current = OT.update_current_orders(spark, f"{scratch}/current", f"{scratch}/feed")
    assert texts(current) == texts(current_orders(spark.createDataFrame(sum(FILES, []), schemas.SALES_ORDERS)))
    table = OT.current_orders_table(spark, f"{scratch}/current").rows()
    dated = lambda *limits: {r.order_id for r in OT.orders_dated(table, *limits).collect()}
    assert dated("2024-01-01", "2024-01-31") == set() and dated("2024-03-02", "2024-03-02") == {"A"}
    assert dated(None, "2024-02-10") | dated("2024-02-11") == {"A", "B", "C", "D"}
    assert not dated(None, "2024-02-10") & dated("2024-02-11")


def test_a_replaced_feed_leaves_no_old_orders(spark, scratch):
    add_file(spark, f"{scratch}/feed", FILE_1)
    OT.update_current_orders(spark, f"{scratch}/current", f"{scratch}/feed")
    spark.createDataFrame(FILE_3[:1], schemas.SALES_ORDERS).write.mode("overwrite").parquet(f"{scratch}/feed")
    assert [r.order_id for r in OT.update_current_orders(spark, f"{scratch}/current", f"{scratch}/feed").collect()] == ["C"]


def test_an_update_cut_off_before_its_end_is_made_again(spark, scratch):
    add_file(spark, f"{scratch}/feed", FILE_1)
    table = OT.current_orders_table(spark, f"{scratch}/current")
    spark.createDataFrame([], OT.CURRENT_ORDERS).write.parquet(f"{scratch}/current/v000000001-lost/rows")
    assert table.newest() is None
    assert OT.update_current_orders(spark, f"{scratch}/current", f"{scratch}/feed").count() == 2


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_rows_around_new_year_stay_in_any_machine_time_zone(spark, scratch, monkeypatch, zone):
    edges = [row(f"E{i}", "2024-12-31", "Completed", "1", 0)[:-1] + (dt.datetime(2024, 12, 31, 22, 30) + dt.timedelta(hours=i),) for i in range(6)]
    add_file(spark, f"{scratch}/feed", edges)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert OT.update_current_orders(spark, f"{scratch}/current", f"{scratch}/feed").count() == 6
    finally:
        monkeypatch.undo()
        time.tzset()
    assert os.environ.get("TZ") != zone
