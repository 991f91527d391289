"""Orders followed beyond the till: their way to the customer, what the platform charged, and when none came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.functions import text as T
from outletlens.functions import timeparts as TP
from outletlens.operators.dedup import keep_last
from outletlens.operators.lookup import left_join_spreading_nulls
from outletlens.plans import loads as L
from outletlens.plans.reports import _with
from outletlens.session import shared_folder

AMOUNT = "decimal(28,4)"
STAGES = ["kitchen", "handover", "ride"]


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """One delivery row per order id, the last exported; rows without an id are left out."""
    rows = L.clean_delivery(raw, extra=("file_modified",)).where("order_id IS NOT NULL")
    return keep_last(rows, ["order_id"], ["file_modified", "source_file", "row_no"])


def order_journey(orders: DataFrame, packing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Seconds that each order spent in the kitchen, waiting for its rider, and on the road.

    One row per order, also without a kitchen or delivery row; a stage with a missing time is
    null, and times out of order give negative seconds.  ``slowest_stage`` needs all three, the
    earlier stage winning ties.  ``deliveries`` holds one row per order id.
    """
    kitchen = packing.where("order_id IS NOT NULL").select(
        F.col("order_id").alias("order_no"), "accepted_time", "mark_ready_time")
    cooked = orders.join(kitchen, "order_no", "left")
    rides = deliveries.select("order_id", F.col("status").alias("delivery_status"), "dispatched_at", "delivered_at")
    rows = left_join_spreading_nulls(cooked, rides, "client_order_id", "order_id",
                                     ["delivery_status", "dispatched_at", "delivered_at"])
    times = rows.select(
        "order_no", "outlet", "channel", "order_date", "status", "delivery_status",
        TP.gap_seconds("accepted_time", "mark_ready_time").alias("kitchen_s"),
        TP.gap_seconds("mark_ready_time", "dispatched_at").alias("handover_s"),
        TP.gap_seconds("dispatched_at", "delivered_at").alias("ride_s"),
        TP.gap_seconds("created", "delivered_at").alias("total_s"))
    seconds = F.array(*[F.col(f"{stage}_s") for stage in STAGES])
    slowest = F.array(*map(F.lit, STAGES))[F.array_position(seconds, F.array_max(seconds)).cast("int") - 1]
    known = F.col("kitchen_s").isNotNull() & F.col("handover_s").isNotNull() & F.col("ride_s").isNotNull()
    return times.withColumn("slowest_stage", F.when(known, slowest))


def platform_settlement(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each delivery order was billed next to what the delivery platform charged for it.

    ``orders`` holds the last exported row per order number with its ``grand_total`` as exported.
    Successful orders with one platform id are billed together; a cancelled delivery is charged
    nothing.  Missing amounts count as zero.
    """
    paid = F.when(F.col("status") == "Success", T.to_decimal("grand_total"))
    billed = orders.where("order_no IS NOT NULL AND client_order_id IS NOT NULL").groupBy(
        F.col("client_order_id").alias("id")).agg(
        F.coalesce(F.sum(paid), F.lit(0)).alias("billed"), F.min("order_date").alias("order_date"),
        F.coalesce(F.max(F.col("order_type") == "Delivery"), F.lit(False)).alias("to_deliver"))
    charged = deliveries.select(
        F.col("order_id").alias("id"), "platform", F.to_date("created_at").alias("created_on"),
        F.when(F.col("cancelled_at").isNull(), F.col("total")).alias("charged"), F.lit(True).alias("delivery"))
    both = billed.join(charged, "id", "full").where("delivery OR to_deliver").select(
        "id", "platform", F.when(F.col("delivery"), F.col("created_on")).otherwise(F.col("order_date")).alias("day"),
        F.coalesce("billed", F.lit(0)).cast(AMOUNT).alias("billed"),
        F.coalesce("charged", F.lit(0)).cast(AMOUNT).alias("charged"), "to_deliver", "delivery")
    difference = (F.col("billed") - F.col("charged")).cast(AMOUNT)
    outcome = F.when(F.col("to_deliver").isNull(), "no order").when(F.col("delivery").isNull(), "no delivery") \
               .when(difference == 0, "agrees").otherwise("differs")
    return both.select("id", "platform", "day", "billed", "charged", difference.alias("difference"), outcome.alias("outcome"))


def order_outages(orders: DataFrame, least: float = 5, weeks: int = 4) -> DataFrame:
    """Gaps in which an outlet got no orders through a channel although it usually gets some.

    ``missed`` is the mean number of orders in the same span of the ``weeks`` weeks before, ends
    excluded; gaps with fewer than ``least`` are left out.  The time from the last order to the
    end of the table is a gap with no ``next_order``.

    Orders are counted per minute first.  Each gap then asks for the running total of orders at
    both of its ends in earlier weeks, so one sorted pass answers all of them.  An outlet's
    channel has at most a row per minute of its history, however many orders it gets.
    """
    shared_folder(orders.sparkSession)
    lane = ["outlet", "channel"]
    minutes = orders.where("created IS NOT NULL").groupBy(
        F.trim("outlet").alias("outlet"), "channel", F.col("created").alias("last_order")).agg(
        F.count(F.lit(1)).alias("orders")).checkpoint()
    end = minutes.select(F.max("last_order")).scalar()
    following = F.lead("last_order").over(Window.partitionBy(*lane).orderBy("last_order"))
    gaps = minutes.withColumn("next_order", following).withColumn("stop", F.coalesce("next_order", end))

    def moment(at, count, sign):
        return F.struct(at.alias("at"), count.cast("long").alias("count"), F.lit(sign).alias("sign"))

    moments = [moment(F.col("last_order"), F.col("orders"), 0)]
    for week in range(1, weeks + 1):
        back = F.make_dt_interval(days=F.lit(7 * week))
        # Orders are timed to the minute: those before the stop are those up to a minute earlier.
        moments += [moment(F.col("last_order") - back, F.lit(0), -1),
                    moment(F.col("stop") - back - F.make_dt_interval(mins=F.lit(1)), F.lit(0), 1)]
    asked = gaps.select(*lane, "last_order", "next_order", "stop", F.inline(F.array(*moments)))
    so_far = F.sum("count").over(Window.partitionBy(*lane).orderBy("at"))
    missed = asked.where("last_order < stop OR sign = 0").withColumn("so_far", so_far * F.col("sign")).where(
        "last_order < stop").groupBy(*lane, "last_order", "next_order").agg(
        (F.sum("so_far") / F.lit(float(weeks))).alias("missed"))
    return missed.where(F.col("missed") >= least)


_CURRENT_DELIVERIES_SQL = f"""SELECT * FROM ({L.DELIVERY_WITH_EXPORT_TIME_SQL}) d WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_modified DESC, source_file DESC, row_no DESC) = 1"""

ORDER_JOURNEY_SQL = _with(orders=L.CLEAN_ORDER_SUMMARY_SQL, packing=L.CLEAN_PACKING_SQL,
                          deliveries=_CURRENT_DELIVERIES_SQL) + """
, times AS (
  SELECT o.order_no, o.outlet, o.channel, o.order_date, o.status, d.status AS delivery_status,
         date_diff('second', accepted_time, mark_ready_time) AS kitchen_s,
         date_diff('second', mark_ready_time, dispatched_at) AS handover_s,
         date_diff('second', dispatched_at, delivered_at) AS ride_s, date_diff('second', created, delivered_at) AS total_s
  FROM orders o LEFT JOIN packing p ON p.order_id = o.order_no LEFT JOIN deliveries d ON d.order_id = o.client_order_id)
SELECT *, CASE WHEN kitchen_s IS NULL OR handover_s IS NULL OR ride_s IS NULL THEN NULL
               WHEN kitchen_s >= handover_s AND kitchen_s >= ride_s THEN 'kitchen'
               WHEN handover_s >= ride_s THEN 'handover' ELSE 'ride' END AS slowest_stage
FROM times
"""

PLATFORM_SETTLEMENT_SQL = _with(parsed=L.order_summary_parsed_sql(", grand_total"), deliveries=_CURRENT_DELIVERIES_SQL) + """
, orders AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (
    PARTITION BY order_no ORDER BY file_modified DESC, source_file DESC, sheet_row DESC) = 1),
placed AS (SELECT * FROM orders WHERE order_no IS NOT NULL AND client_order_id IS NOT NULL),
ids AS (SELECT order_id AS id FROM deliveries UNION SELECT client_order_id FROM placed WHERE order_type = 'Delivery'),
amounts AS (
  SELECT i.id, d.platform, d.order_id, count(o.order_no) AS orders,
         CASE WHEN d.order_id IS NULL THEN min(o.order_date) ELSE CAST(d.created_at AS DATE) END AS day,
         COALESCE(sum(TRY_CAST(o.grand_total AS DECIMAL(18,4))) FILTER (WHERE o.status = 'Success'), 0) AS billed,
         CASE WHEN d.cancelled_at IS NULL THEN COALESCE(d.total, 0) ELSE 0 END AS charged
  FROM ids i LEFT JOIN deliveries d ON d.order_id = i.id LEFT JOIN placed o ON o.client_order_id = i.id
  GROUP BY i.id, d.platform, d.order_id, d.created_at, d.cancelled_at, d.total)
SELECT id, platform, day, billed, charged, billed - charged AS difference,
       CASE WHEN orders = 0 THEN 'no order' WHEN order_id IS NULL THEN 'no delivery'
            WHEN billed = charged THEN 'agrees' ELSE 'differs' END AS outcome
FROM amounts
"""

ORDER_OUTAGES_SQL = _with(loaded=L.CLEAN_ORDER_SUMMARY_SQL) + """
, orders AS (SELECT trim(outlet) AS outlet, channel, created FROM loaded WHERE created IS NOT NULL),
gaps AS (
  SELECT outlet, channel, created AS last_order, lead(created) OVER (PARTITION BY outlet, channel ORDER BY created) AS next_order
  FROM (SELECT DISTINCT * FROM orders) o),
ended AS (SELECT *, COALESCE(next_order, (SELECT max(created) FROM orders)) AS stop FROM gaps)
SELECT g.outlet, g.channel, last_order, next_order, count(*) / 4.0 AS missed
FROM ended g, (SELECT unnest([7, 14, 21, 28]) AS days) w, orders o
WHERE o.outlet = g.outlet AND o.channel = g.channel
  AND o.created > last_order - to_days(CAST(days AS INTEGER)) AND o.created < stop - to_days(CAST(days AS INTEGER))
GROUP BY 1, 2, 3, 4 HAVING count(*) >= $least * 4
"""
