"""Ready-to-run streaming jobs over a folder of stored feed tables.

Each job treats its feed table as a stream of files, runs it to the end of the available
files (``Trigger.AvailableNow``) with a checkpoint and a table in a fresh run folder under
the session's shared checkpoint folder, and returns the resulting table.  Calling the
underlying ``outletlens.streaming.ingest`` functions with a fixed table and checkpoint path
gives the long-running, restartable form of the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outletlens.operators.summary import load_summary
from outletlens.plans import delivery_metrics as D
from outletlens.plans import kitchen_metrics as K
from outletlens.plans import loads as L
from outletlens.plans import order_history as OH
from outletlens.plans.reports import _with
from outletlens.sources import tables as TB
from outletlens.streaming import ingest as I
from outletlens.streaming import storage as ST


def _feed_stream(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The feed's files as a stream, whether its table is one file or a folder of part files."""
    path = TB.table_path(folder, feed)
    schema = TB.read_table(spark, folder, feed).schema
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isDirectory():
        return I.file_stream(spark, path, schema, "parquet")
    return I.file_stream(spark, folder, schema, "parquet", file_glob=f"{feed}.parquet")


def _outlets(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_table(spark, folder, TB.OUTLET_DIRECTORY)


def _summary_writer(run: str, date_col: str):
    def report(loaded: DataFrame, batch_id: int) -> None:
        ST.write_batch_partition(load_summary(loaded, date_col, "outlet"), f"{run}/summary",
                                 batch_id)
    return report


def _append_job(spark, folder, feed, name, clean, date_col) -> DataFrame:
    run = ST.run_folder(spark, name)
    I.ingest_append(_feed_stream(spark, folder, feed), clean, f"{run}/table",
                    f"{run}/checkpoint", report=_summary_writer(run, date_col))
    return spark.read.parquet(f"{run}/table").drop(ST.BATCH_COLUMN)


def delivery_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery exports loaded file by file into the delivery table, each file once."""
    return _append_job(spark, folder, TB.DELIVERY_FEED, "delivery_stream_ingest",
                       L.clean_delivery, "created_at")


def consumption_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Usage workbooks loaded file by file into the consumption table, each file once."""
    return _append_job(spark, folder, TB.CONSUMPTION_FEED, "consumption_stream_ingest",
                       L.clean_consumption, "order_date")


def stock_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stock uploads loaded file by file into the stock table, each file once."""
    outlets = _outlets(spark, folder)
    return _append_job(spark, folder, TB.STOCK_FEED, "stock_stream_ingest",
                       lambda raw: L.clean_stock(raw, outlets), "snapshot_time")


PACKING_KEY, PACKING_ORDER = ["order_id"], ["source_file", "row_no"]
ORDER_KEY, ORDER_ORDER = ["order_no"], ["source_file", "sheet_row"]
EXPORT_ORDER = ["file_modified", "source_file"]


def _packing_stream(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Kitchen exports merged file by file, and the packing table they give."""
    outlets = _outlets(spark, folder)
    summarise = _summary_writer(run, "accepted_time")
    I.ingest_first_per_key(_feed_stream(spark, folder, TB.PACKING_FEED),
                           lambda raw: L.packing_candidates(raw, outlets), PACKING_KEY, PACKING_ORDER,
                           f"{run}/table", f"{run}/checkpoint",
                           report=lambda rows, batch_id: summarise(L.complete_packing(rows), batch_id))
    return L.complete_packing(I.first_per_key(spark, f"{run}/table", PACKING_KEY, PACKING_ORDER))


def packing_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Kitchen exports merged file by file; the first row per order spans every file seen."""
    return _packing_stream(spark, folder, ST.run_folder(spark, "packing_stream_ingest"))


def order_summary_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Order workbooks merged file by file; the first row per order number spans every file."""
    run = ST.run_folder(spark, "order_summary_stream_ingest")
    I.ingest_first_per_key(_feed_stream(spark, folder, TB.ORDER_FEED), L.order_summary_parsed,
                           ORDER_KEY, ORDER_ORDER, f"{run}/table", f"{run}/checkpoint",
                           report=_summary_writer(run, "order_date"))
    return I.first_per_key(spark, f"{run}/table", ORDER_KEY, ORDER_ORDER).select(*L.ORDER_COLUMNS)


def order_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per order number; later exports replace earlier ones."""
    run, order = ST.run_folder(spark, "order_summary_upsert"), [*EXPORT_ORDER, "sheet_row"]
    I.ingest_latest_per_key(_feed_stream(spark, folder, TB.ORDER_FEED), L.order_summary_parsed,
                            ORDER_KEY, order, f"{run}/table", f"{run}/checkpoint")
    return I.latest_per_key(spark, f"{run}/table", ORDER_KEY, order).select(*L.ORDER_COLUMNS)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order's amounts and status, from all workbooks read so far.

    The stored table holds each exported row once, so a workbook read twice or late gives the
    same history.
    """
    run, place = ST.run_folder(spark, "order_history"), ["source_file", "sheet_row"]
    I.ingest_first_per_key(_feed_stream(spark, folder, TB.ORDER_FEED), OH.order_states, place, ["file_modified"],
                           f"{run}/table", f"{run}/checkpoint")
    return OH.order_versions(I.first_per_key(spark, f"{run}/table", place, ["file_modified"]))


UPSERT_DELIVERY_COLUMNS = ["order_id", "outlet", "payment_mode", "status", "created_at",
                           "dispatched_at", "delivered_at", "td_slo_del", "td_dip_del",
                           "source_file", "row_no"]


def delivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current delivery row per order id; later exports replace earlier ones."""
    run, order = ST.run_folder(spark, "delivery_upsert"), [*EXPORT_ORDER, "row_no"]
    I.ingest_latest_per_key(_feed_stream(spark, folder, TB.DELIVERY_FEED),
                            lambda raw: L.clean_delivery(raw, extra=("file_modified",)),
                            ["order_id"], order, f"{run}/table", f"{run}/checkpoint")
    return I.latest_per_key(spark, f"{run}/table", ["order_id"], order).select(*UPSERT_DELIVERY_COLUMNS)


def stock_current_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock per outlet and material from successive counts."""
    run = ST.run_folder(spark, "stock_current_merge")
    outlets = _outlets(spark, folder)
    I.ingest_current_stock(_feed_stream(spark, folder, TB.STOCK_FEED),
                           lambda raw: L.clean_stock(raw, outlets), f"{run}/table",
                           f"{run}/checkpoint")
    return I.current_stock(spark, f"{run}/table").select(
        "outlet", "raw_material", "existing_stock", "snapshot_time")


def delivery_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running late and on-time counts per outlet and day, kept in the stream's state."""
    run, keys = ST.run_folder(spark, "delivery_status_stream"), ["outlet", "day"]
    stream = L.clean_delivery(_feed_stream(spark, folder, TB.DELIVERY_FEED))
    I.stream_running_counts(D.delivery_punctuality_daily(stream), f"{run}/result", f"{run}/checkpoint", keys)
    return I.running_counts(spark, f"{run}/result", keys).select(
        "outlet", "day", "deliveries", "late", "on_time", "unknown")


def packing_bucket_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running packing-time histogram per outlet with first-row rules across all files.

    It is counted from the packing table that the stream keeps, so it is right after every
    batch, also when a newly read file hides an order that was counted before.
    """
    return K.packing_bucket_histogram(
        _packing_stream(spark, folder, ST.run_folder(spark, "packing_bucket_stream")))


# ---------------------------------------------------------------- the same results in SQL

ORDER_SUMMARY_UPSERT_SQL = f"""
SELECT {', '.join(L.ORDER_COLUMNS)} FROM ({L.ORDER_SUMMARY_PARSED_SQL}) parsed
QUALIFY row_number() OVER (PARTITION BY order_no
                           ORDER BY file_modified DESC, source_file DESC, sheet_row DESC) = 1
"""

ORDER_HISTORY_SQL = OH.ORDER_HISTORY_SQL

DELIVERY_UPSERT_SQL = f"""
SELECT {', '.join(UPSERT_DELIVERY_COLUMNS)} FROM ({L.DELIVERY_WITH_EXPORT_TIME_SQL}) d
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY file_modified DESC, source_file DESC, row_no DESC) = 1
"""

STOCK_CURRENT_MERGE_SQL = _with(stock=f"SELECT DISTINCT * FROM ({L.CLEAN_STOCK_SQL}) s") + """
, latest AS (SELECT outlet, raw_material, max(snapshot_time) AS t FROM stock GROUP BY 1, 2)
SELECT s.outlet, s.raw_material, CAST(sum(s.existing_stock) AS DECIMAL(28,4)) AS existing_stock,
       s.snapshot_time
FROM stock s JOIN latest l
  ON s.outlet = l.outlet AND s.raw_material = l.raw_material AND s.snapshot_time = l.t
GROUP BY s.outlet, s.raw_material, s.snapshot_time
"""
