"""Delivery analytics over the cleaned delivery table.

Every loaded row counts, repeated exports included, exactly as the stored table holds them.
All reports are single aggregations (partial aggregation on the map side, one shuffle on the
grouping keys) over a narrow projection of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions import timeparts as TP
from outletlens.plans import loads as L
from outletlens.plans.reports import _with

LATE = "Delay"
ON_TIME = "Deliver on time"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def punctuality_counts(df: DataFrame) -> list:
    """deliveries, late, on_time and unknown counts of a delivery group."""
    status = F.col("status")
    return [F.count(F.lit(1)).cast("bigint").alias("deliveries"),
            _count_if(status == LATE).alias("late"),
            _count_if(status == ON_TIME).alias("on_time"),
            _count_if(status.isNull()).alias("unknown")]


def delivery_punctuality_daily(delivery: DataFrame) -> DataFrame:
    """Late, on-time and unknown deliveries per trimmed outlet and day of order creation."""
    rows = delivery.select(F.trim("outlet").alias("outlet"),
                           F.to_date("created_at").alias("day"), "status")
    return rows.groupBy("outlet", "day").agg(*punctuality_counts(rows))


def stage_gaps(df: DataFrame) -> DataFrame:
    """The four delivery stage gaps in true, unwrapped seconds."""
    return df.select(
        "*",
        TP.gap_seconds("accepted_at", "ready_for_pickup_at").alias("prep_s"),
        TP.gap_seconds("ready_for_pickup_at", "dispatched_at").alias("wait_s"),
        TP.gap_seconds("dispatched_at", "delivered_at").alias("ride_s"),
        TP.gap_seconds("delivery_slot_end", "delivered_at").alias("lateness_s"),
    )


def delivery_stage_times(delivery: DataFrame) -> DataFrame:
    """Count and mean of each stage gap per trimmed outlet and month of creation."""
    rows = stage_gaps(delivery.select(
        F.trim("outlet").alias("outlet"), TP.month_start("created_at").alias("month_start"),
        "accepted_at", "ready_for_pickup_at", "dispatched_at", "delivered_at",
        "delivery_slot_end"))
    aggs = []
    for gap in ("prep", "wait", "ride", "lateness"):
        aggs += [F.count(f"{gap}_s").cast("bigint").alias(f"n_{gap}"),
                 F.avg(f"{gap}_s").alias(f"avg_{gap}_s")]
    return rows.groupBy("outlet", "month_start").agg(*aggs)


def delivery_agent_daily(delivery: DataFrame) -> DataFrame:
    """Deliveries, late deliveries and mean in-range ride seconds per agent and day."""
    ride = TP.gap_seconds("dispatched_at", "delivered_at")
    rows = delivery.where(F.col("delivery_agent").isNotNull()).select(
        F.trim("delivery_agent").alias("delivery_agent"),
        F.to_date("created_at").alias("day"), "status",
        F.when((ride >= 0) & (ride < TP.SECONDS_PER_DAY), ride).alias("ride_s"))
    return rows.groupBy("delivery_agent", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        _count_if(F.col("status") == LATE).alias("late"),
        F.avg("ride_s").alias("avg_ride_s"))


def delivery_late_by_channel(delivery: DataFrame, orders: DataFrame) -> DataFrame:
    """Late share per sales channel and month; deliveries without an order have no channel.

    Orders are reduced to one channel per platform order id before the join, so a delivery
    row is never counted twice.
    """
    channels = (orders.where(F.col("client_order_id").isNotNull())
                      .groupBy("client_order_id").agg(F.min("channel").alias("channel")))
    rows = delivery.select("order_id", "status", TP.month_start("created_at").alias("month_start"))
    joined = rows.join(channels, rows["order_id"] == channels["client_order_id"], "left")
    out = joined.groupBy("channel", "month_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        _count_if(F.col("status") == LATE).alias("late"))
    return out.withColumn("late_share", F.col("late") / F.col("deliveries"))


def payment_mode_mix(delivery: DataFrame) -> DataFrame:
    """Deliveries and billed total per outlet, month and normalised payment mode."""
    rows = delivery.select(F.trim("outlet").alias("outlet"),
                           TP.month_start("created_at").alias("month_start"),
                           F.lower(F.trim("payment_mode")).alias("payment_mode"), "total")
    return rows.groupBy("outlet", "month_start", "payment_mode").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.sum("total").cast("decimal(28,4)").alias("amount"))


def coupon_usage(delivery: DataFrame) -> DataFrame:
    """Uses, discount and billed total per coupon code (trimmed, case kept) and month."""
    rows = delivery.where(F.col("coupon").isNotNull()).select(
        F.trim("coupon").alias("coupon"), TP.month_start("created_at").alias("month_start"),
        "discount", "total")
    return rows.groupBy("coupon", "month_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("uses"),
        F.sum("discount").cast("decimal(28,4)").alias("discount"),
        F.sum("total").cast("decimal(28,4)").alias("total"))


def cancelled_deliveries_monthly(delivery: DataFrame) -> DataFrame:
    """Cancelled deliveries (a cancel time is set) per outlet and month, with stated reasons."""
    rows = delivery.select(F.trim("outlet").alias("outlet"),
                           TP.month_start("created_at").alias("month_start"),
                           F.col("cancelled_at").isNotNull().alias("_cancelled"),
                           F.col("cancel_reason").isNotNull().alias("_reason"))
    out = rows.groupBy("outlet", "month_start").agg(
        _count_if(F.col("_cancelled")).alias("cancelled"),
        _count_if(F.col("_cancelled") & F.col("_reason")).alias("with_reason"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"))
    return out.where(F.col("cancelled") > 0)


def delivery_hourly_load(delivery: DataFrame) -> DataFrame:
    """Deliveries and late deliveries per outlet, weekday (1 = Monday) and hour of creation."""
    rows = delivery.where(F.col("created_at").isNotNull()).select(
        F.trim("outlet").alias("outlet"), TP.iso_weekday("created_at").alias("weekday"),
        F.hour("created_at").cast("int").alias("hour"), "status")
    return rows.groupBy("outlet", "weekday", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        _count_if(F.col("status") == LATE).alias("late"))


def delivery_gap_seconds(delivery: DataFrame) -> DataFrame:
    """Per loaded row, the four clock-style gaps as signed seconds with whole days kept."""
    return delivery.select(
        "source_file", "row_no", "order_id",
        TP.gap_seconds("delivery_slot_end", "delivered_at").alias("slot_to_delivery_s"),
        TP.gap_seconds("dispatched_at", "delivered_at").alias("dispatch_to_delivery_s"),
        TP.gap_seconds("delivery_slot_end", "dispatched_at").alias("slot_to_dispatch_s"),
        TP.gap_seconds("dispatched_at", "ready_for_pickup_at").alias("dispatch_to_ready_s"))


def duplicate_delivery_rows(raw_delivery: DataFrame) -> DataFrame:
    """Order ids exported in more than one row, with how many distinct versions and files.

    ``variants`` counts distinct rows once the file name, position and modification time are
    ignored, so 1 means the repeats are exact copies.
    """
    content = [c for c in raw_delivery.columns if c not in ("source_file", "row_no", "file_modified")]
    out = raw_delivery.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.struct(*content)).cast("bigint").alias("variants"),
        F.count_distinct("source_file").cast("bigint").alias("files"))
    return out.where(F.col("rows") > 1)


def week_start(ts) -> F.Column:
    """Monday of the week of a timestamp, as a date (no time-zone arithmetic)."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(d, F.weekday(d))


def delivery_platform_weekly(delivery: DataFrame) -> DataFrame:
    """On-time share and mean true lateness per delivery platform and week of creation.

    ``on_time_share`` is on-time deliveries over deliveries with a known status (null when
    none); ``avg_lateness_s`` is the mean of delivered minus slot end in seconds, early
    deliveries negative, over rows with both times.
    """
    rows = delivery.where(F.col("created_at").isNotNull()).select(
        "platform", week_start("created_at").alias("week_start"), "status",
        TP.gap_seconds("delivery_slot_end", "delivered_at").alias("lateness_s"))
    out = rows.groupBy("platform", "week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        _count_if(F.col("status") == LATE).alias("late"),
        _count_if(F.col("status") == ON_TIME).alias("on_time"),
        F.avg("lateness_s").alias("avg_lateness_s"))
    known = F.col("late") + F.col("on_time")
    return out.select("platform", "week_start", "deliveries", "late", "on_time",
                      F.when(known > 0, F.col("on_time") / known).alias("on_time_share"),
                      "avg_lateness_s")


def ride_seconds_in_range(delivery: DataFrame) -> DataFrame:
    """Rows with a dispatch-to-delivery time of at least 0 and under one day, as ``ride_s``."""
    ride = TP.gap_seconds("dispatched_at", "delivered_at")
    return delivery.select("*", ride.alias("ride_s")) \
                   .where((F.col("ride_s") >= 0) & (F.col("ride_s") < TP.SECONDS_PER_DAY))


# ---------------------------------------------------------------- the same results in SQL

_D = _with(delivery=L.CLEAN_DELIVERY_SQL)
_GAP = "date_diff('second', {0}, {1})"

DELIVERY_PUNCTUALITY_DAILY_SQL = _D + """
SELECT trim(outlet) AS outlet, CAST(created_at AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE status = 'Delay') AS late,
       count(*) FILTER (WHERE status = 'Deliver on time') AS on_time,
       count(*) FILTER (WHERE status IS NULL) AS unknown
FROM delivery GROUP BY 1, 2
"""

DELIVERY_STAGE_TIMES_SQL = _D + f"""
, g AS (
  SELECT trim(outlet) AS outlet, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
         {_GAP.format('accepted_at', 'ready_for_pickup_at')} AS prep,
         {_GAP.format('ready_for_pickup_at', 'dispatched_at')} AS wait,
         {_GAP.format('dispatched_at', 'delivered_at')} AS ride,
         {_GAP.format('delivery_slot_end', 'delivered_at')} AS lateness
  FROM delivery)
SELECT outlet, month_start, count(prep) AS n_prep, avg(prep) AS avg_prep_s,
       count(wait) AS n_wait, avg(wait) AS avg_wait_s, count(ride) AS n_ride,
       avg(ride) AS avg_ride_s, count(lateness) AS n_lateness, avg(lateness) AS avg_lateness_s
FROM g GROUP BY 1, 2
"""

DELIVERY_AGENT_DAILY_SQL = _D + f"""
SELECT trim(delivery_agent) AS delivery_agent, CAST(created_at AS DATE) AS day,
       count(*) AS deliveries, count(*) FILTER (WHERE status = 'Delay') AS late,
       avg(CASE WHEN {_GAP.format('dispatched_at', 'delivered_at')} >= 0
                 AND {_GAP.format('dispatched_at', 'delivered_at')} < 86400
                THEN {_GAP.format('dispatched_at', 'delivered_at')} END) AS avg_ride_s
FROM delivery WHERE delivery_agent IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_LATE_BY_CHANNEL_SQL = _with(delivery=L.CLEAN_DELIVERY_SQL,
                                     orders=L.CLEAN_ORDER_SUMMARY_SQL) + """
, ch AS (SELECT client_order_id, min(channel) AS channel FROM orders
         WHERE client_order_id IS NOT NULL GROUP BY 1)
SELECT ch.channel, CAST(date_trunc('month', d.created_at) AS DATE) AS month_start,
       count(*) AS deliveries, count(*) FILTER (WHERE d.status = 'Delay') AS late,
       count(*) FILTER (WHERE d.status = 'Delay') / count(*) AS late_share
FROM delivery d LEFT JOIN ch ON d.order_id = ch.client_order_id
GROUP BY 1, 2
"""

PAYMENT_MODE_MIX_SQL = _D + """
SELECT trim(outlet) AS outlet, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       lower(trim(payment_mode)) AS payment_mode, count(*) AS deliveries,
       CAST(sum(total) AS DECIMAL(28,4)) AS amount
FROM delivery GROUP BY 1, 2, 3
"""

COUPON_USAGE_SQL = _D + """
SELECT trim(coupon) AS coupon, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       count(*) AS uses, CAST(sum(discount) AS DECIMAL(28,4)) AS discount,
       CAST(sum(total) AS DECIMAL(28,4)) AS total
FROM delivery WHERE coupon IS NOT NULL GROUP BY 1, 2
"""

CANCELLED_DELIVERIES_MONTHLY_SQL = _D + """
SELECT trim(outlet) AS outlet, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       count(*) FILTER (WHERE cancelled_at IS NOT NULL) AS cancelled,
       count(*) FILTER (WHERE cancelled_at IS NOT NULL AND cancel_reason IS NOT NULL) AS with_reason,
       count(*) AS deliveries
FROM delivery GROUP BY 1, 2
HAVING count(*) FILTER (WHERE cancelled_at IS NOT NULL) > 0
"""

DELIVERY_HOURLY_LOAD_SQL = _D + """
SELECT trim(outlet) AS outlet, CAST(isodow(created_at) AS INTEGER) AS weekday,
       CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS deliveries,
       count(*) FILTER (WHERE status = 'Delay') AS late
FROM delivery WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""

DELIVERY_GAP_SECONDS_SQL = _D + f"""
SELECT source_file, row_no, order_id,
       {_GAP.format('delivery_slot_end', 'delivered_at')} AS slot_to_delivery_s,
       {_GAP.format('dispatched_at', 'delivered_at')} AS dispatch_to_delivery_s,
       {_GAP.format('delivery_slot_end', 'dispatched_at')} AS slot_to_dispatch_s,
       {_GAP.format('dispatched_at', 'ready_for_pickup_at')} AS dispatch_to_ready_s
FROM delivery
"""

RAW_DELIVERY_CONTENT = L.RAW_DELIVERY_COLUMNS

DUPLICATE_DELIVERY_ROWS_SQL = f"""
SELECT order_id, count(*) AS rows,
       count(DISTINCT row({', '.join(RAW_DELIVERY_CONTENT)})) AS variants,
       count(DISTINCT source_file) AS files
FROM delivery_export GROUP BY order_id HAVING count(*) > 1
"""

DELIVERY_PLATFORM_WEEKLY_SQL = _D + """
, w AS (SELECT platform, CAST(CAST(created_at AS DATE) - CAST(isodow(created_at) - 1 AS INTEGER) AS DATE) AS week_start, status,
               date_diff('second', delivery_slot_end, delivered_at) AS lateness
        FROM delivery WHERE created_at IS NOT NULL),
g AS (SELECT platform, week_start, count(*) AS deliveries,
             count(*) FILTER (WHERE status = 'Delay') AS late,
             count(*) FILTER (WHERE status = 'Deliver on time') AS on_time,
             avg(lateness) AS avg_lateness_s
      FROM w GROUP BY 1, 2)
SELECT platform, week_start, deliveries, late, on_time,
       CASE WHEN late + on_time > 0 THEN on_time / (late + on_time) END AS on_time_share,
       avg_lateness_s
FROM g
"""
