"""Revenue forecasts from monthly history.

Each product's months are fitted by least squares to a linear trend plus a level for each calendar
month.  With the months numbered t = 0, 1, ..., that fit has a closed form: the trend is the sum of
(t - mean t of its calendar month) x revenue over a number that depends on the calendar alone, and
every level follows from its mean.  So one pass of sums per product is enough, months without sales
need no rows, and with integers throughout the result does not depend on how rows are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import columns as C
from salescope.operators.lookups import with_product


def forecast_product_revenue(orders: DataFrame, products: DataFrame, horizon: int = 12) -> DataFrame:
    """Completed revenue of every product name in each of the `horizon` months after the last one.

    `orders` are current orders.  Unknown and unnamed products form one NULL group.  All series span
    the first to the last month of all completed orders, with 0 where nothing was sold; under 13
    months there is no forecast.
    """
    sold = orders.where(C.is_status("status", C.COMPLETED) & F.col("order_date").isNotNull())
    monthly = (
        with_product(sold, products, "product_name")
        .groupBy(F.trim("product_name").alias("product_name"), C.month_start("order_date").alias("month"))
        .agg((F.coalesce(F.sum("revenue"), F.lit(0)) * 100).cast("decimal(38,0)").alias("cents"))
    )

    def number(month: str) -> Column:
        return F.year(month) * 12 + F.month(month) - 1

    span = monthly.agg(F.min(number("month")).alias("start"), F.max("month").alias("last")).withColumn(
        "months", number("last") - F.col("start") + 1).where("months >= 13")
    years, extra = F.floor(F.col("months") / 12), F.col("months") % 12
    # `extra` calendar months occur in years + 1 years, the others in `years` years.
    spread = 12 * (extra * (years + 1) * ((years + 1) * (years + 1) - 1) + (12 - extra) * years * (years * years - 1))
    # One row: a proven size bound for the broadcast.
    dated = monthly.crossJoin(F.broadcast(span.withColumn("spread", spread).withColumn("common", years * (years + 1))))

    def calendar(t) -> tuple:
        """Place of month number `t` in the year (from the first month), how often it occurs, and the sum of its numbers."""
        place = t % 12
        times = F.floor((F.col("months") - 1 - place) / 12) + 1
        return place, times, times * place + 6 * times * (times - 1)

    t = number("month") - F.col("start")
    place, times, total = calendar(t)
    pull = (F.col("common") / times).cast("long") * (times * t - total)
    sums = dated.groupBy("product_name", "start", "last", "months", "spread", "common").agg(
        F.sum(F.col("cents") * pull.cast("decimal(18,0)")).cast("decimal(38,0)").alias("pull"),
        F.array(*[F.coalesce(F.sum(F.when(place == i, F.col("cents"))), F.lit(0)).cast("decimal(38,0)") for i in range(12)]).alias("levels"),
    )
    ahead = sums.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t = F.col("months") - 1 + F.col("ahead")
    place, times, total = calendar(t)
    scale = (F.col("common") * F.col("spread")).cast("decimal(18,0)")
    above = F.col("levels")[place.cast("int")] * scale + F.col("pull") * (times * t - total).cast("decimal(18,0)")
    return ahead.select(
        "product_name", F.add_months("last", F.col("ahead")).alias("month"),
        C.cents_ratio(above.cast("decimal(38,0)"), (times.cast("decimal(18,0)") * scale).cast("decimal(38,0)")).alias("forecast_revenue"))
