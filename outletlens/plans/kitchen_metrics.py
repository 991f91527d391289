"""Kitchen (packing-time) analytics and the quantile reports of packing and ride times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions import text as T
from outletlens.functions import timeparts as TP
from outletlens.operators.dedup import keep_first, set_aside_by_first
from outletlens.operators.lookup import broadcast_if_small
from outletlens.plans import loads as L
from outletlens.plans.reports import _with

TOP_BUCKET = TP.DURATION_BUCKET_LABELS[-1]
THREE_HOURS = 3 * 3600

# Accuracy asked of Spark's quantile sketch: the rank error is at most n / accuracy, far
# inside the 1% of n a kitchen manager needs.
QUANTILE_ACCURACY = 10_000


def packing_bucket_histogram(packing: DataFrame) -> DataFrame:
    """Packed orders per outlet and ten-minute packing-time bucket."""
    return packing.groupBy("outlet", "time_range") \
                  .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def packing_daily_stats(packing: DataFrame) -> DataFrame:
    """Orders and true (unwrapped) packing seconds per outlet and day of acceptance."""
    d = TP.gap_seconds("accepted_time", "mark_ready_time")
    rows = packing.select("outlet", F.to_date("accepted_time").alias("day"), d.alias("d"))
    return rows.groupBy("outlet", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("d").alias("avg_s"),
        F.max("d").cast("bigint").alias("max_s"),
        F.count(F.when(F.col("d") < 0, 1)).cast("bigint").alias("negative"),
        F.count(F.when(F.col("d") > THREE_HOURS, 1)).cast("bigint").alias("over_3h"))


def packing_slow_orders(packing: DataFrame) -> DataFrame:
    """Orders in the top bucket (over three hours once wrapped, so ready-before-accepted too)."""
    return packing.where(F.col("time_range") == TOP_BUCKET).select(
        "order_id", "outlet", "accepted_time", "mark_ready_time", "time_diff")


def unknown_outlet_rows(raw_packing: DataFrame, raw_stock: DataFrame,
                        outlets: DataFrame) -> DataFrame:
    """Raw kitchen and stock rows whose outlet id is null or missing from the directory."""
    ids = broadcast_if_small(outlets.select(F.col("outlet_id").alias("_known")))
    packing_ids = raw_packing.select(F.lit("packing").alias("feed"),
                                     F.col("restaurant_id").cast("int").alias("outlet_id"))
    stock_ids = raw_stock.select(F.lit("stock").alias("feed"),
                                 T.filename_outlet_id(F.col("source_file")).alias("outlet_id"))
    counts = packing_ids.unionByName(stock_ids).groupBy("feed", "outlet_id") \
                        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.join(ids, counts["outlet_id"] == ids["_known"], "left_anti")


def packing_rows_dropped(raw_packing: DataFrame) -> DataFrame:
    """Kitchen rows the packing load does not keep: 'repeat' or 'missing time'."""
    parsed = L.packing_parsed(raw_packing)
    repeats = set_aside_by_first(parsed, ["order_id"], ["source_file", "row_no"]) \
        .select("source_file", "row_no", "order_id", F.lit("repeat").alias("reason"))
    first = keep_first(parsed, ["order_id"], ["source_file", "row_no"])
    incomplete = first.where(F.col("accepted_time").isNull() | F.col("mark_ready_time").isNull()) \
        .select("source_file", "row_no", "order_id", F.lit("missing time").alias("reason"))
    return repeats.unionByName(incomplete)


def approx_packing_time_quantiles(packing: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of true packing seconds."""
    d = TP.gap_seconds("accepted_time", "mark_ready_time")
    rows = packing.select("outlet", d.alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return rows.groupBy("outlet").agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                                      q.alias("_q")) \
               .select("outlet", "orders", F.col("_q")[0].cast("bigint").alias("p50_s"),
                       F.col("_q")[1].cast("bigint").alias("p90_s"))


def approx_ride_time_quantiles(delivery: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of ride seconds (0 to < 1 day)
    per trimmed outlet and month."""
    ride = TP.gap_seconds("dispatched_at", "delivered_at")
    rows = delivery.select(F.trim("outlet").alias("outlet"),
                           TP.month_start("created_at").alias("month_start"), ride.alias("r")) \
                   .where((F.col("r") >= 0) & (F.col("r") < TP.SECONDS_PER_DAY))
    q = F.percentile_approx("r", [0.5, 0.9], accuracy)
    return rows.groupBy("outlet", "month_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")) \
        .select("outlet", "month_start", "n", F.col("_q")[0].cast("bigint").alias("p50_s"),
                F.col("_q")[1].cast("bigint").alias("p90_s"))


# ---------------------------------------------------------------- the same results in SQL

_P = _with(packing=L.CLEAN_PACKING_SQL)

PACKING_BUCKET_HISTOGRAM_SQL = _P + """
SELECT outlet, time_range, count(*) AS orders FROM packing GROUP BY 1, 2
"""

PACKING_DAILY_STATS_SQL = _P + """
, d AS (SELECT outlet, CAST(accepted_time AS DATE) AS day,
               date_diff('second', accepted_time, mark_ready_time) AS d FROM packing)
SELECT outlet, day, count(*) AS orders, avg(d) AS avg_s, max(d) AS max_s,
       count(*) FILTER (WHERE d < 0) AS negative, count(*) FILTER (WHERE d > 10800) AS over_3h
FROM d GROUP BY 1, 2
"""

PACKING_SLOW_ORDERS_SQL = _P + f"""
SELECT order_id, outlet, accepted_time, mark_ready_time, time_diff FROM packing
WHERE time_range = '{TOP_BUCKET}'
"""

UNKNOWN_OUTLET_ROWS_SQL = """
WITH ids AS (
  SELECT 'packing' AS feed, CAST(restaurant_id AS INTEGER) AS outlet_id FROM packing_export
  UNION ALL
  SELECT 'stock', TRY_CAST(split_part(split_part(regexp_extract(source_file, '([^/]*)$', 1), '_', 2), '-', 1)
                           AS INTEGER) FROM stock_export)
SELECT feed, outlet_id, count(*) AS rows FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM outlet_directory d WHERE d.outlet_id = i.outlet_id)
GROUP BY 1, 2
"""

PACKING_ROWS_DROPPED_SQL = _with(parsed=L.PACKING_PARSED_SQL) + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_no) AS rn
             FROM parsed)
SELECT source_file, row_no, order_id,
       CASE WHEN rn > 1 THEN 'repeat' ELSE 'missing time' END AS reason
FROM ranked WHERE rn > 1 OR accepted_time IS NULL OR mark_ready_time IS NULL
"""
