"""Bill-of-materials quantities that changed after they were exported to the accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.operators.lookup import left_join_spreading_nulls
from outletlens.plans import loads as L
from outletlens.plans import reports as R

ISSUED, CURRENT = "issued", "current"
QUANTITY = "decimal(28,4)"


def composite_item_corrections(orders: DataFrame, consumption: DataFrame, delivery: DataFrame,
                               cutoff: dt.datetime) -> DataFrame:
    """Labels of the bill-of-materials export whose total differs from what was exported.

    Takes the raw feeds.  *Issued* is the export over the files present at ``cutoff``,
    *current* the one over all files; quantities are added up per item name, material and
    outlet, a label missing on one side counting as 0 there.

    Both states come from one pass over each feed.  An order's first row may differ between
    them, so the first of all its rows and the first of those present at the cutoff are taken
    together; deliveries and usage then join the states they belong to.  An order has many usage
    rows, so it gets its payment modes first and the usage rows are shuffled for one join only.
    """
    present = F.col("file_modified") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    states = F.when(present, F.array(F.lit(ISSUED), F.lit(CURRENT))).otherwise(F.array(F.lit(CURRENT)))

    row = F.struct("source_file", "sheet_row", "client_order_id", "order_date", "channel")
    first = L.order_summary_parsed(orders).where("order_no IS NOT NULL").groupBy("order_no").agg(
        F.min(F.when(present, row)).alias(ISSUED), F.min(row).alias(CURRENT))
    kept = first.select("order_no", F.explode(F.create_map(F.lit(ISSUED), ISSUED, F.lit(CURRENT), CURRENT)).alias(
        "state", "order")).where("order.order_date IS NOT NULL")

    def in_state(order_id: str):
        return F.concat("state", F.lit(":"), order_id)

    picked = kept.select("order_no", "state", in_state("order.client_order_id").alias("delivery_key"),
                         "order.order_date", "order.channel")
    paid = L.clean_delivery(delivery, extra=("file_modified",)).select(
        "order_id", "payment_mode", F.explode(states).alias("state")).select(
        in_state("order_id").alias("_paid_key"), "payment_mode")
    labelled = left_join_spreading_nulls(picked, paid, "delivery_key", "_paid_key", ["payment_mode"]).select(
        "order_no", "state", R.composite_item_name().alias("composite_item_name"))

    used = L.clean_consumption(consumption, extra=("file_modified",)).select(
        "order_no", F.col("outlet").alias("usage_outlet"), "raw_material", "rm_qty", present.alias("present"))
    joined = labelled.join(used, "order_no").where(F.col("present") | (F.col("state") == CURRENT))

    def total(state: str):
        return F.coalesce(F.sum(F.when(F.col("state") == state, F.col("rm_qty"))), F.lit(0)).cast(QUANTITY)

    sums = joined.groupBy("composite_item_name", F.col("raw_material").alias("mapped_items"),
                          F.trim("usage_outlet").alias("outlet")).agg(
        total(ISSUED).alias("issued_quantity"), total(CURRENT).alias("current_quantity"))
    return sums.where("issued_quantity != current_quantity").withColumn(
        "change", (F.col("current_quantity") - F.col("issued_quantity")).cast(QUANTITY))


def _at_cutoff(sql: str) -> str:
    for feed in ("order_export", "consumption_export", "delivery_export"):
        sql = sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE file_modified <= $cutoff)")
    return sql


COMPOSITE_ITEM_CORRECTIONS_SQL = f"""
SELECT composite_item_name, mapped_items, outlet, sum(issued) AS issued_quantity, sum(now) AS current_quantity,
       sum(now) - sum(issued) AS change
FROM (SELECT composite_item_name, mapped_items, outlet, COALESCE(mapped_quantity, 0) AS issued, 0 AS now
      FROM ({_at_cutoff(R.COMPOSITE_ITEM_BACKFILL_SQL)}) i
      UNION ALL
      SELECT composite_item_name, mapped_items, outlet, 0, COALESCE(mapped_quantity, 0)
      FROM ({R.COMPOSITE_ITEM_BACKFILL_SQL}) c) b
GROUP BY 1, 2, 3 HAVING sum(now) <> sum(issued)
"""
