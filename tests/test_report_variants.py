"""Report variants agree with the results they are derived from."""

from salescope import jobs
from salescope.plans.rep_analyses import value_at_position


def test_value_at_position_counts_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([(5,), (5,), (3,), (None,)], "v int")
    assert [value_at_position(df, "v", k).collect() for k in (2, 3, 4)] == [[(5,)], [(3,)], []]


def test_region_cards_are_a_slice_of_the_dashboard(spark, data_root):
    base = str(data_root / "odd") if (data_root / "odd").exists() else str(data_root / "sf0.001")
    whole = jobs.dashboard_tables(spark, base).where("not year_all and not region_all and status_all")
    cards = jobs.kpi_cards_by_region(spark, base)
    assert sorted(map(str, cards.collect())) == sorted(map(str, whole.select(cards.columns).collect()))


def test_overview_text_shows_the_overview(spark, data_root):
    base = str(data_root / "sf0.001")
    numbers = {r.rep_name: r for r in jobs.rep_overview(spark, base).collect()}
    rows = jobs.rep_overview_text(spark, base).collect()
    assert len(rows) == len(numbers)
    for r in rows:
        n = numbers[r.rep_name]
        sign = "-" if n.total_revenue < 0 else ""
        assert (r.total_revenue, r.total_orders) == (f"{sign}${abs(n.total_revenue):,.2f}", n.total_orders)
        assert abs(float(r.cancel_rate.rstrip("%")) - n.cancel_rate) <= 0.0551
