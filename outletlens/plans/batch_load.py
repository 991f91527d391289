"""One load run of a feed: from a folder of exported files to the stored table.

``run_load`` does what the chain's loaders have always done, as Spark jobs:

1. read every export file of the folder (CSV by header name or position, or workbooks);
2. skip the load when the folder or the batch is empty;
3. clean the batch with the feed's load;
4. commit it to the table as one partition (``load_id=<id>``), replacing an earlier attempt
   of the same load, so a retry never adds rows twice;
5. write a cleaned CSV copy (not for stock) as ``<copy_path>/load_id=<id>``, read back
   from the committed partition so the batch is computed once;
6. set aside the rows whose cells failed to parse (``<table>_quarantine/load_id=<id>``);
7. return the batch summary: its dates, rows per outlet and total rows.

Input files are never deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outletlens.operators.summary import load_summary
from outletlens.plans import loads as L
from outletlens.sources import sinks
from outletlens.sources.csv_folder import read_csv_folder
from outletlens.sources.workbook import read_workbook_folder


@dataclass(frozen=True)
class FeedSpec:
    columns: list[str]
    source: str                       # 'csv_by_name', 'csv_by_position' or 'workbook'
    clean: Callable[..., DataFrame]
    quarantine: Callable[[DataFrame], DataFrame]
    date_col: str
    needs_outlets: bool = False
    clean_copy: bool = True


FEEDS = {
    "delivery": FeedSpec(L.RAW_DELIVERY_COLUMNS, "csv_by_name", L.clean_delivery,
                         L.quarantine_delivery, "created_at"),
    "packing": FeedSpec(L.RAW_PACKING_COLUMNS, "csv_by_name", L.clean_packing,
                        L.quarantine_packing, "accepted_time", needs_outlets=True),
    "order_summary": FeedSpec(L.RAW_ORDER_COLUMNS, "workbook", L.clean_order_summary,
                              L.quarantine_order_summary, "order_date"),
    "consumption": FeedSpec(L.RAW_CONSUMPTION_COLUMNS, "workbook", L.clean_consumption,
                            L.quarantine_consumption, "order_date"),
    "stock": FeedSpec(L.RAW_STOCK_COLUMNS, "csv_by_position", L.clean_stock,
                      L.quarantine_stock, "snapshot_time", needs_outlets=True,
                      clean_copy=False),
}


@dataclass
class LoadResult:
    feed: str
    load_id: str | None
    rows: int
    quarantined: int
    summary: DataFrame | None
    table_partition: str | None


def read_export_folder(spark: SparkSession, feed: str, folder: str) -> DataFrame:
    """The raw feed table of every export file in ``folder``."""
    spec = FEEDS[feed]
    if spec.source == "workbook":
        return read_workbook_folder(spark, folder, spec.columns)
    return read_csv_folder(spark, folder, spec.columns, by_name=spec.source == "csv_by_name")


def run_load(spark: SparkSession, feed: str, folder: str, table_path: str,
             copy_path: str | None = None, outlets: DataFrame | None = None,
             load_id: str | None = None) -> LoadResult:
    """Load every export file of ``folder`` into the feed's table; see the module notes."""
    spec = FEEDS[feed]
    raw = read_export_folder(spark, feed, folder)
    if raw.isEmpty():
        return LoadResult(feed, None, 0, 0, None, None)
    load_id = load_id or f"{dt.datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    clean = spec.clean(raw, outlets) if spec.needs_outlets else spec.clean(raw)
    partition = sinks.append_table(clean, table_path, load_id)
    loaded = spark.read.parquet(partition)
    if spec.clean_copy and copy_path is not None:
        copy_partition = f"{copy_path.rstrip('/')}/{sinks.LOAD_COLUMN}={load_id}"
        sinks.write_clean_copy(loaded, copy_partition, mode="overwrite")
    bad = spec.quarantine(raw)
    quarantine_path = f"{table_path.rstrip('/')}_quarantine"
    bad.write.mode("overwrite").parquet(f"{quarantine_path}/{sinks.LOAD_COLUMN}={load_id}")
    quarantined = spark.read.parquet(f"{quarantine_path}/{sinks.LOAD_COLUMN}={load_id}").count()
    return LoadResult(feed, load_id, loaded.count(), quarantined,
                      load_summary(loaded, spec.date_col, "outlet"), partition)
