"""How many orders a kitchen had in preparation at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens.plans import loads as L
from outletlens.plans.reports import _with


def kitchen_peak_load_daily(packing: DataFrame) -> DataFrame:
    """Greatest number of orders in preparation at once per kitchen and day, and its earliest moment.

    An order counts from its acceptance up to, not including, its ready time; orders ready at
    or before acceptance are left out.  An order that runs past midnight counts on every day it
    touches.  Only days with an order in the kitchen have a row.

    Orders become +1 and -1 changes, which are shuffled once, by kitchen and day.  Each day is
    first counted from zero at its midnight and reduced to one row; the orders that were open at
    that midnight follow from the sums of the days before and are added to its peak.  So a
    window holds one kitchen's changes of a day, or its days, but never all its changes.
    """
    kitchen = ["restaurant_id", "outlet"]
    orders = packing.where("mark_ready_time > accepted_time")

    def change(time: str, by: int) -> Column:
        return F.struct(F.col(time).alias("at"), F.lit(by).cast("long").alias("change"))

    def moment(open_orders: Column, at: Column) -> Column:
        """Sorts by the number of open orders, greatest first, then by time."""
        return F.struct((-open_orders).alias("open"), at.alias("at"))

    changes = orders.select(*kitchen, F.inline(F.array(change("accepted_time", 1), change("mark_ready_time", -1)))) \
                    .withColumn("day", F.to_date("at"))
    # The running sum takes all changes of one moment together.
    so_far = Window.partitionBy(*kitchen, "day").orderBy("at")
    days = changes.withColumn("open", F.sum("change").over(so_far)).groupBy(*kitchen, "day").agg(
        F.sum("change").alias("change"), F.min("at").alias("first_at"),
        F.min(moment(F.col("open"), F.col("at"))).alias("best"))

    by_day = Window.partitionBy(*kitchen).orderBy("day")
    days = days.withColumns({"left_open": F.sum("change").over(by_day), "next_day": F.lead("day").over(by_day)})
    midnight, at_midnight = F.col("day").cast("timestamp_ntz"), F.col("left_open") - F.col("change")
    later = moment(at_midnight - F.col("best")["open"], F.col("best")["at"])
    # A change at midnight itself already counts in the number then open.
    best = F.when(F.col("first_at") > midnight, F.least(later, moment(at_midnight, midnight))).otherwise(later)

    # Orders left open stay so until the next change, which comes: it is the one that ends them.
    until_next = F.when(F.col("left_open") > 0, F.sequence("day", F.date_sub("next_day", 1))).otherwise(F.array("day"))
    touched = days.select(*kitchen, F.col("day").alias("changed"), best.alias("best"), "left_open",
                          F.explode(until_next).alias("day"))
    best = F.when(F.col("day") == F.col("changed"), F.col("best")).otherwise(moment(F.col("left_open"), midnight))
    return touched.withColumn("best", best).where("best.open < 0").select(
        "restaurant_id", "day", "outlet", (-F.col("best")["open"]).alias("peak"), F.col("best")["at"].alias("peak_at"))


KITCHEN_PEAK_LOAD_DAILY_SQL = _with(packing=L.CLEAN_PACKING_SQL) + """
, orders AS (SELECT * FROM packing WHERE mark_ready_time > accepted_time),
touched AS (
  SELECT restaurant_id, outlet, accepted_time, mark_ready_time,
         unnest(generate_series(date_trunc('day', accepted_time), mark_ready_time - INTERVAL 1 MICROSECOND,
                                INTERVAL 1 DAY)) AS midnight
  FROM orders),
moments AS (SELECT DISTINCT restaurant_id, outlet, midnight, greatest(midnight, accepted_time) AS moment FROM touched),
loads AS (
  SELECT m.restaurant_id, m.outlet, m.midnight, m.moment, count(*) AS open
  FROM moments m JOIN orders o ON o.restaurant_id IS NOT DISTINCT FROM m.restaurant_id
    AND o.accepted_time <= m.moment AND o.mark_ready_time > m.moment
  GROUP BY 1, 2, 3, 4)
SELECT restaurant_id, CAST(midnight AS DATE) AS day, outlet, open AS peak, moment AS peak_at FROM loads
QUALIFY row_number() OVER (PARTITION BY restaurant_id, midnight ORDER BY open DESC, moment) = 1
"""
