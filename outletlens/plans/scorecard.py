"""The daily outlet scorecard across orders, deliveries, kitchen timings and usage.

Each feed is first reduced to one partial row per (outlet, day); the four partial tables are
stacked and summed per key.  That is one exchange with map-side combining, where a chain of
three full outer joins would shuffle every side again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions import timeparts as TP
from outletlens.plans import loads as L
from outletlens.plans.reports import _with

SCORECARD_COLUMNS = ["outlet", "day", "orders", "revenue", "deliveries", "late", "packed",
                     "avg_pack_s", "rm_qty"]

_PARTS = ["orders", "revenue", "deliveries", "late", "packed", "pack_s", "rm_qty"]


def _part(df: DataFrame, **values) -> DataFrame:
    cols = [F.trim("outlet").alias("outlet"), values.pop("day").alias("day")]
    types = {"revenue": "decimal(28,4)", "rm_qty": "decimal(28,4)", "pack_s": "bigint"}
    for name in _PARTS:
        v = values.get(name)
        cols.append((v if v is not None else F.lit(None)).cast(types.get(name, "bigint")).alias(name))
    return df.select(*cols)


def outlet_daily_kpis(orders: DataFrame, delivery: DataFrame, packing: DataFrame,
                      consumption: DataFrame) -> DataFrame:
    """One row per trimmed outlet and day present in any feed.

    orders and revenue (successful orders only) from the orders table, deliveries and late
    deliveries, packed orders and their mean unwrapped packing seconds, and material usage.
    A feed with no rows for the day gives zero counts and null sums and means.
    """
    pack_s = TP.gap_seconds("accepted_time", "mark_ready_time")
    parts = [
        _part(orders, day=F.col("order_date"), orders=F.lit(1),
              revenue=F.when(F.col("status") == "Success", F.col("my_amount"))),
        _part(delivery, day=F.to_date("created_at"), deliveries=F.lit(1),
              late=F.when(F.col("status") == "Delay", 1).otherwise(0)),
        _part(packing, day=F.to_date("accepted_time"), packed=F.lit(1), pack_s=pack_s),
        _part(consumption, day=F.col("order_date"), rm_qty=F.col("rm_qty")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    out = rows.groupBy("outlet", "day").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late"),
        F.coalesce(F.sum("packed"), F.lit(0)).cast("bigint").alias("packed"),
        F.avg("pack_s").alias("avg_pack_s"),
        F.sum("rm_qty").cast("decimal(28,4)").alias("rm_qty"))
    return out.select(*SCORECARD_COLUMNS)


OUTLET_DAILY_KPIS_SQL = _with(
    orders=L.CLEAN_ORDER_SUMMARY_SQL, delivery=L.CLEAN_DELIVERY_SQL, packing=L.CLEAN_PACKING_SQL,
    consumption=L.CLEAN_CONSUMPTION_SQL) + """
, o AS (SELECT trim(outlet) AS outlet, order_date AS day, count(*) AS orders,
               sum(my_amount) FILTER (WHERE status = 'Success') AS revenue
        FROM orders GROUP BY 1, 2),
d AS (SELECT trim(outlet) AS outlet, CAST(created_at AS DATE) AS day, count(*) AS deliveries,
             count(*) FILTER (WHERE status = 'Delay') AS late FROM delivery GROUP BY 1, 2),
p AS (SELECT trim(outlet) AS outlet, CAST(accepted_time AS DATE) AS day, count(*) AS packed,
             avg(date_diff('second', accepted_time, mark_ready_time)) AS avg_pack_s
      FROM packing GROUP BY 1, 2),
c AS (SELECT trim(outlet) AS outlet, order_date AS day, sum(rm_qty) AS rm_qty
      FROM consumption GROUP BY 1, 2),
k AS (SELECT outlet, day FROM o UNION SELECT outlet, day FROM d
      UNION SELECT outlet, day FROM p UNION SELECT outlet, day FROM c)
SELECT k.outlet, k.day, COALESCE(o.orders, 0) AS orders, CAST(o.revenue AS DECIMAL(28,4)) AS revenue,
       COALESCE(d.deliveries, 0) AS deliveries, COALESCE(d.late, 0) AS late,
       COALESCE(p.packed, 0) AS packed, p.avg_pack_s, CAST(c.rm_qty AS DECIMAL(28,4)) AS rm_qty
FROM k
LEFT JOIN o ON o.outlet IS NOT DISTINCT FROM k.outlet AND o.day IS NOT DISTINCT FROM k.day
LEFT JOIN d ON d.outlet IS NOT DISTINCT FROM k.outlet AND d.day IS NOT DISTINCT FROM k.day
LEFT JOIN p ON p.outlet IS NOT DISTINCT FROM k.outlet AND p.day IS NOT DISTINCT FROM k.day
LEFT JOIN c ON c.outlet IS NOT DISTINCT FROM k.outlet AND c.day IS NOT DISTINCT FROM k.day
"""
