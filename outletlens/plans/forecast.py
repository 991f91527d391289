"""Next week's daily material demand per outlet, for purchasing.

The forecast has two factors, both estimated over the last full weeks of history:

* orders expected at the outlet on each weekday (the weekday's mean order count), and
* material used per order at the outlet (usage divided by orders over the same weeks).

Forecast usage for a future day is their product, so a busy Saturday asks for more onions
than a quiet Tuesday while a dish-mix change shows up in the usage-per-order factor.  When
the weeks hold usage but no orders for an outlet (a feed gap), the factor falls back to
the material's mean daily usage.

How many weeks to look back is chosen per outlet: a short history follows changes, a long one
averages out chance.  Every length is tried on past weeks, each time with the weeks before it
only, and the length with the smallest error is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.functions import timeparts as TP
from outletlens.session import shared_folder

SERIES = ["outlet", "raw_material", "unit"]
HISTORY_WEEKS = (4, 8, 16, 26)


def history_lengths(daily_usage: DataFrame, weeks: Sequence[int], tests: int) -> DataFrame:
    """The number of ``weeks`` to look back for each outlet: the one that erred least in ``tests`` weeks.

    ``daily_usage`` has ``rm_qty`` per series and day and ``week``, counted back from 0.  Errors
    are relative to a series' mean usage, so that units and popular materials weigh alike; on
    ties the shorter history wins.
    """
    weekly = daily_usage.groupBy(*SERIES, "week").agg(F.sum("rm_qty").cast("double").alias("qty"))
    by_week = weekly.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("week", "qty"))).alias("by_week"))
    history = F.transform(F.sequence(F.lit(0), F.lit(max(weeks) + tests - 1)),
                          lambda week: F.coalesce(F.element_at("by_week", week), F.lit(0.0)))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)

    def error(length):
        misses = F.transform(F.sequence(F.lit(1), F.lit(tests)), lambda test: F.abs(
            total(F.slice("history", test + 1, F.lit(length))) / length - F.element_at("history", test)))
        return F.struct((total(misses) / total(F.col("history"))).alias("error"), F.lit(length).alias("weeks"))

    errors = by_week.select("outlet", history.alias("history")).where(total(F.col("history")) > 0) \
                    .select("outlet", F.inline(F.array(*map(error, weeks))))
    summed = errors.groupBy("outlet", "weeks").agg(F.sum("error").alias("error"))
    return summed.groupBy("outlet").agg(F.min(F.struct("error", "weeks"))["weeks"].alias("weeks"))


def material_demand_forecast(consumption: DataFrame, orders: DataFrame, horizon_days: int = 7,
                             weeks: Sequence[int] = HISTORY_WEEKS, tests: int = 8,
                             history_end: Column | None = None) -> DataFrame:
    """Daily usage forecast for the ``horizon_days`` after the end of the usage history.

    ``history_end`` defaults to the latest usage date.  ``weeks`` are the lengths of history to
    choose from, by their errors in the last ``tests`` weeks.
    """
    shared_folder(consumption.sparkSession)
    last = history_end if history_end is not None else consumption.select(F.max("order_date")).scalar()
    first = F.date_sub(last, 7 * (max(weeks) + tests) - 1)

    def recent(rows: DataFrame) -> DataFrame:
        week = F.floor(F.date_diff(last, "order_date") / 7).cast("int")
        return rows.withColumn("outlet", F.trim("outlet")).where(F.col("order_date").between(first, last)) \
                   .withColumn("week", week)

    # One pass over the usage table; what is left is outlets x materials x recent days.
    daily_usage = recent(consumption).groupBy(*SERIES, "order_date", "week").agg(
        F.sum("rm_qty").alias("rm_qty")).withColumn("end", F.lit(last).cast("date")).checkpoint()
    lengths = history_lengths(daily_usage, weeks, tests)
    usage = daily_usage.join(lengths, "outlet").where("week < weeks").groupBy(*SERIES, "weeks", "end").agg(
        F.sum("rm_qty").cast("double").alias("window_qty"))

    daily_orders = recent(orders).groupBy("outlet", "order_date", "week").agg(F.count(F.lit(1)).alias("n")) \
        .join(lengths, "outlet").where("week < weeks")
    window_orders = daily_orders.groupBy("outlet").agg(F.sum("n").alias("window_orders"))
    weekday_orders = daily_orders.groupBy("outlet", "weeks", TP.iso_weekday("order_date").alias("weekday")).agg(
        F.sum("n").alias("n")).select("outlet", "weekday", (F.col("n") / F.col("weeks")).alias("expected_orders"))

    factors = usage.join(window_orders, "outlet", "left").select(
        *SERIES, "weeks", "end", (F.col("window_qty") / F.col("window_orders")).alias("usage_per_order"),
        (F.col("window_qty") / (7 * F.col("weeks"))).alias("daily_mean"))
    days = factors.select("*", F.explode(F.sequence(
        F.date_add("end", 1), F.date_add("end", horizon_days))).alias("forecast_date")) \
        .withColumn("weekday", TP.iso_weekday("forecast_date"))
    joined = days.join(weekday_orders, ["outlet", "weekday"], "left")
    expected = F.coalesce(F.col("expected_orders"), F.lit(0.0))
    qty = F.when(F.col("usage_per_order").isNotNull(), F.col("usage_per_order") * expected).otherwise(F.col("daily_mean"))
    return joined.select(
        *SERIES, "forecast_date", "weekday", expected.alias("expected_orders"), "usage_per_order",
        qty.alias("forecast_rm_qty"), F.date_sub("end", 7 * F.col("weeks") - 1).alias("history_start"),
        F.col("end").alias("history_end"))
