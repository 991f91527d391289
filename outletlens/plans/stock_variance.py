"""Counted stock against what should be left: the previous count less the usage since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.operators.lookup import UNKNOWN_OUTLET
from outletlens.plans import loads as L
from outletlens.plans.reports import _with
from outletlens.plans.units import BASE_QUANTITY, in_base_units


def _closing_counts(stock: DataFrame, units: DataFrame) -> DataFrame:
    """``counted`` per outlet, day and material, from the outlet's last count of the day."""
    rows = in_base_units(stock.select(F.trim("outlet").alias("outlet"), "snapshot_time", "raw_material", "unit",
                                      "existing_stock"), "existing_stock", units, "counted")
    by_count = rows.where(F.col("counted").isNotNull() & (F.col("outlet") != UNKNOWN_OUTLET)) \
        .withColumn("day", F.to_date("snapshot_time")) \
        .groupBy("outlet", "day", "snapshot_time", "raw_material").agg(F.sum("counted").alias("counted"))
    last = by_count.groupBy("outlet", "day").agg(F.max("snapshot_time").alias("snapshot_time"))
    return by_count.join(last, ["outlet", "day", "snapshot_time"]).select(
        "outlet", "day", "raw_material", F.col("counted").cast(BASE_QUANTITY).alias("counted"))


def stock_variance_daily(stock: DataFrame, consumption: DataFrame, units: DataFrame) -> DataFrame:
    """Each outlet's count of a day next to the stock expected from the last earlier one.

    One row per outlet, day with a count, and material in that or an earlier count of the
    outlet, in base units.  ``counted`` is null for a material that is not in the day's count
    (zero counts are not stored).  ``previous`` is its stock in the latest earlier count that
    has it, ``used`` the usage after that day up to this one, and ``unconverted`` the number of
    usage rows of those days without a quantity or a factor.  Without an earlier count the
    columns after ``counted`` are null.  ``stock`` needs its exported ``unit``.

    Counts and daily usage of a material meet in one window over the outlet and material, in
    which running totals of usage replace a join over date ranges.
    """
    counts = _closing_counts(stock, units)
    days = counts.groupBy("outlet").agg(F.collect_set("day").alias("days"))
    known = counts.groupBy("outlet", "raw_material").agg(F.min("day").alias("since")).join(days, "outlet").select(
        "outlet", "raw_material", F.explode(F.filter("days", lambda d: d >= F.col("since"))).alias("day"))
    used = in_base_units(consumption.where("order_date IS NOT NULL").select(
        F.trim("outlet").alias("outlet"), F.col("order_date").alias("day"), "raw_material", "unit", "rm_qty"),
        "rm_qty", units, "used").groupBy("outlet", "day", "raw_material").agg(
        F.sum("used").alias("used"), F.count(F.when(F.col("used").isNull(), 1)).alias("unconverted"))

    timeline = known.withColumn("row", F.lit(True)).unionByName(counts, allowMissingColumns=True).unionByName(
        used, allowMissingColumns=True).groupBy("outlet", "raw_material", "day").agg(
        F.max("row").alias("row"), F.max("counted").alias("counted"), F.coalesce(F.sum("used"), F.lit(0)).alias("used"),
        F.coalesce(F.sum("unconverted"), F.lit(0)).alias("unconverted"))
    by_day = Window.partitionBy("outlet", "raw_material").orderBy("day")
    totals = timeline.withColumn("used", F.sum("used").over(by_day)).withColumn(
        "unconverted", F.sum("unconverted").over(by_day))
    counted = F.when(F.col("counted").isNotNull(), F.struct("day", "counted", "used", "unconverted"))
    before = F.last(counted, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    rows = totals.withColumn("before", before).where("row")
    since = {c: F.col(c) - F.col("before")[c] for c in ("used", "unconverted")}
    expected = F.col("before")["counted"] - since["used"]
    return rows.select(
        "outlet", "day", "raw_material", "counted", F.col("before")["day"].alias("previous_day"),
        F.col("before")["counted"].alias("previous"), since["used"].cast(BASE_QUANTITY).alias("used"),
        since["unconverted"].alias("unconverted"), expected.cast(BASE_QUANTITY).alias("expected"),
        (F.col("counted") - expected).cast(BASE_QUANTITY).alias("variance"))


_STOCK_WITH_UNIT = f"SELECT {', '.join(L.STOCK_COLUMNS)}, unit FROM ({L.STOCK_PARSED_SQL}) p WHERE existing_stock IS NOT NULL"
STOCK_AND_USAGE_SQL = _with(stock=_STOCK_WITH_UNIT, consumption=L.CLEAN_CONSUMPTION_SQL)

STOCK_VARIANCE_DAILY_SQL = STOCK_AND_USAGE_SQL + """
, counts AS (
  SELECT trim(outlet) AS outlet, CAST(snapshot_time AS DATE) AS day, snapshot_time, s.raw_material,
         sum(existing_stock * factor) AS counted
  FROM stock s JOIN material_unit u ON s.raw_material = u.raw_material AND s.unit = u.unit
  WHERE outlet <> '0' GROUP BY 1, 2, 3, 4),
closing AS (
  SELECT * FROM counts QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY outlet, day)),
usage AS (
  SELECT trim(outlet) AS outlet, order_date, c.raw_material, rm_qty * factor AS quantity
  FROM consumption c LEFT JOIN material_unit u ON c.raw_material = u.raw_material AND c.unit = u.unit),
listed AS (
  SELECT d.outlet, d.day, m.raw_material
  FROM (SELECT DISTINCT outlet, day FROM closing) d
  JOIN (SELECT outlet, raw_material, min(day) AS since FROM closing GROUP BY 1, 2) m
    ON d.outlet = m.outlet AND d.day >= m.since),
dated AS (
  SELECT l.*, c.counted, (SELECT max(p.day) FROM closing p WHERE p.outlet = l.outlet
                          AND p.raw_material = l.raw_material AND p.day < l.day) AS previous_day
  FROM listed l LEFT JOIN closing c USING (outlet, day, raw_material)),
spent AS (
  SELECT d.outlet, d.day, d.raw_material, COALESCE(sum(u.quantity), 0) AS used,
         count(*) FILTER (WHERE u.outlet IS NOT NULL AND u.quantity IS NULL) AS unconverted
  FROM dated d LEFT JOIN usage u ON u.outlet = d.outlet AND u.raw_material = d.raw_material
                                AND u.order_date > d.previous_day AND u.order_date <= d.day
  WHERE d.previous_day IS NOT NULL GROUP BY 1, 2, 3)
SELECT d.outlet, d.day, d.raw_material, d.counted, d.previous_day, p.counted AS previous, s.used, s.unconverted,
       p.counted - s.used AS expected, d.counted - (p.counted - s.used) AS variance
FROM dated d
LEFT JOIN spent s USING (outlet, day, raw_material)
LEFT JOIN closing p ON p.outlet = d.outlet AND p.raw_material = d.raw_material AND p.day = d.previous_day
"""
