"""The daily load: every feed's new export files in one run, each file only once ever.

All feeds share one store (see ``outletlens.streaming.storage``).  A run writes the new rows,
the rows set aside, the summaries and the ledger to new folders and publishes them together,
so a run that stops half-way has loaded nothing, and starting it again loads everything once.
Files loaded by mistake can be taken back in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.operators.dedup import keep_first
from outletlens.operators.lookup import small_side
from outletlens.operators.summary import load_summary
from outletlens.plans import loads as L
from outletlens.streaming import storage as ST

LEDGER, SUMMARIES = "ledger", "summaries"
LEDGER_SCHEMA = "feed string, source_file string, rows_read long, rows_loaded long"
CHANGE_SCHEMA = "feed string, source_file string, row_no int, change string"


@dataclass(frozen=True)
class Feed:
    """How a feed's exported rows become its table.

    ``clean`` gives typed rows with their file and position; of feeds with a ``key`` the first
    row per key counts, over all files ever loaded, and ``finish`` makes the table of them.
    """

    position: str
    clean: Callable[[DataFrame, DataFrame], DataFrame]
    failed: Callable[[DataFrame], DataFrame]
    date: str
    columns: list[str]
    key: str | None = None
    complete: str = "true"
    first_row: int = 0


FEEDS = {
    "orders": Feed("sheet_row", lambda raw, _: L.order_summary_parsed(raw), L.quarantine_order_summary,
                   "order_date", L.ORDER_COLUMNS, key="order_no", first_row=L.FIRST_DATA_SHEET_ROW),
    "consumption": Feed("sheet_row", lambda raw, _: L.clean_consumption(raw), L.quarantine_consumption,
                        "order_date", L.CONSUMPTION_COLUMNS, first_row=L.FIRST_DATA_SHEET_ROW),
    "delivery": Feed("row_no", lambda raw, _: L.clean_delivery(raw), L.quarantine_delivery,
                     "created_at", L.DELIVERY_COLUMNS),
    "packing": Feed("row_no", L.packing_candidates, L.quarantine_packing, "accepted_time", L.PACKING_COLUMNS,
                    key="order_id", complete="accepted_time IS NOT NULL AND mark_ready_time IS NOT NULL"),
    "stock": Feed("row_no", L.clean_stock, L.quarantine_stock, "snapshot_time", L.STOCK_COLUMNS),
}


def _rows(spark: SparkSession, tables: dict[str, list[str]], name: str) -> DataFrame:
    """The rows that a feed's table holds, with their files."""
    feed, rows = FEEDS[name], ST.read_parts(spark, tables[name])
    if feed.key:
        rows = keep_first(rows, [feed.key], ["source_file", feed.position])
    return rows.where(feed.complete)


def _entries(name: str, files: DataFrame, held: DataFrame) -> DataFrame:
    """Ledger entries of a feed's ``files``, whose table holds the rows ``held``."""
    counts = held.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return files.join(counts, "source_file", "left").select(
        F.lit(name).alias("feed"), "source_file", "rows_read", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))


def load_new_files(exports: Mapping[str, DataFrame], outlets: DataFrame, store: str) -> DataFrame:
    """Load the files of ``exports`` that ``store`` has not seen, and return its ledger.

    ``exports`` maps feed names to raw feed tables.  The ledger has one row per feed and file:
    ``rows_read`` counts the file's data rows and ``rows_loaded`` those that the feed's table
    holds now, which later files can lower when their rows come first.  A run without new
    files changes nothing.  Input files are never deleted.
    """
    spark = outlets.sparkSession
    tables = ST.published(spark, store)
    ledger = ST.read_parts(spark, tables[LEDGER]) if tables else spark.createDataFrame([], LEDGER_SCHEMA)
    entries, changed = ledger, False
    for name, raw in exports.items():
        feed = FEEDS[name]
        known = ledger.where(F.col("feed") == name)
        is_data = F.col(feed.position) >= feed.first_row
        files = small_side(raw.join(known, "source_file", "left_anti").groupBy("source_file").agg(
            F.count(F.when(is_data, 1)).alias("rows_read")))
        if files.isEmpty():
            continue
        changed = True
        new = raw.join(files, "source_file", "left_semi")
        added = ST.write_part(feed.clean(new, outlets), store)
        tables[name] = [*tables.get(name, []), added]
        aside = f"{name}_set_aside"
        tables[aside] = [*tables.get(aside, []), ST.write_part(feed.failed(new), store)]

        # Only where the first row of a key counts can new files change what is loaded of old ones.
        held = _rows(spark, tables if feed.key else {name: [added]}, name)
        listed = files.unionByName(known.select("source_file", "rows_read")) if feed.key else files
        now = _entries(name, listed, held)
        entries = (entries.where(F.col("feed") != name) if feed.key else entries).unionByName(now)

        brought = load_summary(held.join(files, "source_file", "left_semi"), feed.date, "outlet")
        summary = brought.select(F.lit(len(tables[name])).alias("load"), F.lit(name).alias("feed"), *brought.columns)
        tables[SUMMARIES] = [*tables.get(SUMMARIES, []), ST.write_part(summary, store)]
    if not changed:
        return ledger
    tables[LEDGER] = [ST.write_part(entries.coalesce(1), store)]
    ST.publish(spark, store, tables)
    return ST.read_parts(spark, tables[LEDGER])


def take_back_files(files: DataFrame, store: str) -> DataFrame:
    """Take loaded files back, leaving the tables of ``store`` as if they had never come.

    ``files`` names them in ``source_file``; names that were not loaded change nothing.  They are
    struck from the ledger, so corrected files of the same name load again; the export files
    themselves and the summaries of earlier loads stay.  Only folders of the store that hold rows
    of these files are written anew, and everything is published at once.

    Returns the exported rows that this changes: 'removed' are loaded rows of the files, 'restored'
    are rows of other files that count now because a row taken back had come first.
    """
    spark = files.sparkSession
    tables = ST.published(spark, store)
    ledger = ST.read_parts(spark, tables[LEDGER])
    files = small_side(files.select("source_file").distinct())
    entries = ledger.join(files, "source_file", "left_anti").select(*ledger.columns)
    changes = spark.createDataFrame([], CHANGE_SCHEMA)
    # At most one row per feed.
    feeds = [r["feed"] for r in ledger.join(files, "source_file", "left_semi").select("feed").distinct().collect()]
    if not feeds:
        return changes

    def without_files(part: str) -> str:
        rows = ST.read_parts(spark, [part])
        if rows.join(files, "source_file", "left_semi").isEmpty():
            return part
        return ST.write_part(rows.join(files, "source_file", "left_anti"), store)

    for name in feeds:
        feed = FEEDS[name]

        def places(rows: DataFrame, change: str) -> DataFrame:
            return rows.select(F.lit(name).alias("feed"), "source_file", F.col(feed.position).alias("row_no"),
                               F.lit(change).alias("change")).distinct()

        before = _rows(spark, tables, name)
        for table in (name, f"{name}_set_aside"):
            tables[table] = [without_files(part) for part in tables[table]]
        changes = changes.unionByName(places(before.join(files, "source_file", "left_semi"), "removed"))
        if feed.key:
            now = _rows(spark, tables, name)
            restored = now.join(before.select("source_file", feed.position), ["source_file", feed.position], "left_anti")
            changes = changes.unionByName(places(restored, "restored"))
            listed = entries.where(F.col("feed") == name).select("source_file", "rows_read")
            entries = entries.where(F.col("feed") != name).unionByName(_entries(name, listed, now))
    changed = ST.write_part(changes, store)
    tables[LEDGER] = [ST.write_part(entries.coalesce(1), store)]
    ST.publish(spark, store, tables)
    return ST.read_parts(spark, [changed])


def loaded_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A feed's table: what its load gives over all files loaded so far."""
    return _rows(spark, ST.published(spark, store), name).select(*FEEDS[name].columns)


def rows_set_aside(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Places of a feed's rows with cells that could not be read, and which."""
    return ST.read_parts(spark, ST.published(spark, store)[f"{name}_set_aside"])


def load_summaries(spark: SparkSession, store: str) -> DataFrame:
    """Dates, rows per outlet and total of what each load of each feed brought in."""
    return ST.read_parts(spark, ST.published(spark, store)[SUMMARIES])


def _ledger_sql(feed: str, table: str, loaded: str, data_rows: str = "true") -> str:
    return f"""
SELECT '{feed}' AS feed, source_file, count(*) FILTER (WHERE {data_rows}) AS rows_read,
       COALESCE(any_value(n), 0) AS rows_loaded
FROM {table} LEFT JOIN (SELECT source_file, count(*) AS n FROM ({loaded}) l GROUP BY 1) USING (source_file)
GROUP BY source_file"""


def _first_orders_sql(where: str = "true") -> str:
    return f"""SELECT * FROM (SELECT * FROM ({L.ORDER_SUMMARY_PARSED_SQL}) p WHERE {where}) p
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY source_file, sheet_row) = 1"""


def _first_packing_sql(where: str = "true") -> str:
    return f"""SELECT * FROM (SELECT * FROM ({L.PACKING_PARSED_SQL}) p WHERE {where}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_no) = 1) f
WHERE accepted_time IS NOT NULL AND mark_ready_time IS NOT NULL"""


DAILY_LOAD_SQL = " UNION ALL ".join([
    _ledger_sql("orders", "order_export", _first_orders_sql(), "sheet_row >= 6"),
    _ledger_sql("consumption", "consumption_export", L.CLEAN_CONSUMPTION_SQL, "sheet_row >= 6"),
    _ledger_sql("delivery", "delivery_export", L.CLEAN_DELIVERY_SQL),
    _ledger_sql("packing", "packing_export", _first_packing_sql()),
    _ledger_sql("stock", "stock_export", L.CLEAN_STOCK_SQL),
])

_KEPT = "source_file NOT IN (SELECT source_file FROM taken_back)"


def _changes_sql(feed: str, position: str, loaded: str, left: str | None = None) -> str:
    places = f"SELECT DISTINCT '{feed}' AS feed, source_file, {position} AS row_no"
    removed = f"{places}, 'removed' AS change FROM ({loaded}) l WHERE NOT ({_KEPT})"
    if left is None:
        return removed
    return f"""{removed} UNION ALL {places}, 'restored' AS change FROM ({left}) n
WHERE (source_file, {position}) NOT IN (SELECT (source_file, {position}) FROM ({loaded}) l)"""


_EXPORTS = ["order_export", "consumption_export", "delivery_export", "packing_export", "stock_export"]
EXPORT_RECALL_SQL = "WITH taken_back AS (" + " UNION ".join(
    f"SELECT source_file FROM {table} WHERE CAST(file_modified AS DATE) = $day" for table in _EXPORTS) + ") " + " UNION ALL ".join([
        _changes_sql("orders", "sheet_row", _first_orders_sql(), _first_orders_sql(_KEPT)),
        _changes_sql("consumption", "sheet_row", L.CLEAN_CONSUMPTION_SQL),
        _changes_sql("delivery", "row_no", L.CLEAN_DELIVERY_SQL),
        _changes_sql("packing", "row_no", _first_packing_sql(), _first_packing_sql(_KEPT)),
        _changes_sql("stock", "row_no", L.CLEAN_STOCK_SQL)])
