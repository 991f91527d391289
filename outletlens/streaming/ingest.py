"""Incremental, exactly-once ingestion of export files with Structured Streaming.

Every ingest reads its source folder as a file stream: the checkpoint records which files
each micro-batch took, so a restarted query resumes where it stopped and a file is never
taken twice.  Each micro-batch goes through ``foreachBatch``:

* ``ingest_append`` cleans the batch and commits it as the partition ``batch_id=<n>`` of
  the table (see ``storage.write_batch_partition``); a replay rewrites the same partition.
* ``ingest_first_per_key`` keeps, across every batch ever seen, the first row per key in
  file order (orders and kitchen timings); ``first_per_key`` reads them.
* ``ingest_latest_per_key`` keeps the latest row per key (order and delivery upserts), for
  ``latest_per_key`` to read.
* ``ingest_current_stock`` keeps, per outlet and material, the rows of the latest count.
* ``stream_running_counts`` keeps a streaming aggregation (Spark's own state store) and
  merges the groups each batch changes into a keyed result table.

The last four commit each batch with one renamed file (see ``storage.merge_batch``).
Empty batches write nothing.  Input files are never deleted; Spark's ``cleanSource`` option
can archive them when wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outletlens.operators.dedup import keep_first, keep_last
from outletlens.streaming import storage as ST

Cleaner = Callable[[DataFrame], DataFrame]
Reporter = Callable[[DataFrame, int], None]


def file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                file_glob: str | None = None, options: dict | None = None) -> DataFrame:
    """A stream of the rows of new files in ``folder`` (not recursive)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(folder)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_append(stream: DataFrame, clean: Cleaner, table_path: str, checkpoint: str,
                  report: Reporter | None = None, available_now: bool = True):
    """Clean each batch and commit it to ``table_path`` exactly once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        out = clean(batch)
        ST.write_batch_partition(out, table_path, batch_id)
        if report is not None:
            report(batch.sparkSession.read.parquet(f"{table_path}/{ST.BATCH_COLUMN}={batch_id}"),
                   batch_id)
    return _run(stream, handle, checkpoint, available_now)


def ingest_first_per_key(stream: DataFrame, prepare: Cleaner, keys: Sequence[str],
                         order: Sequence[str], store: str, checkpoint: str,
                         report: Reporter | None = None, available_now: bool = True):
    """Keep the first row per key (in ``order``) over all files seen so far.

    ``prepare`` turns raw batch rows into the candidate rows (typed, not yet filtered); one
    candidate per key is kept, so a first row that is later found incomplete still hides the
    key's later rows, exactly as a single load over all files would.  ``report`` receives the
    rows that the batch has brought into the table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        added = ST.merge_batch(keep_first(prepare(batch), keys, order), store,
                               lambda rows: keep_first(rows, keys, order))
        if report is not None:
            report(_brought_in(batch.sparkSession, store, added, keys, order), batch_id)
    return _run(stream, handle, checkpoint, available_now)


def _brought_in(spark: SparkSession, store: str, added: str, keys: Sequence[str],
                order: Sequence[str]) -> DataFrame:
    """Rows of the folder ``added`` that are now their key's first."""
    place = [*keys, *order]
    batch = spark.read.parquet(added)
    now = first_per_key(spark, store, keys, order).select(*[F.col(c).alias(f"_now_{c}") for c in place])
    return batch.join(now, [F.col(c).eqNullSafe(F.col(f"_now_{c}")) for c in place], "left_semi")


def first_per_key(spark: SparkSession, store: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows kept by ``ingest_first_per_key``."""
    return ST.read_merged(spark, store, lambda rows: keep_first(rows, keys, order))


def ingest_latest_per_key(stream: DataFrame, prepare: Cleaner, keys: Sequence[str],
                          order: Sequence[str], store: str, checkpoint: str,
                          available_now: bool = True):
    """Keep the latest row per key (greatest ``order``) over all files seen so far.

    Applying the same files again, in any grouping or order, leaves the table unchanged.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            ST.merge_batch(keep_last(prepare(batch), keys, order), store,
                           lambda rows: keep_last(rows, keys, order))
    return _run(stream, handle, checkpoint, available_now)


def latest_per_key(spark: SparkSession, store: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows kept by ``ingest_latest_per_key``."""
    return ST.read_merged(spark, store, lambda rows: keep_last(rows, keys, order))


def _latest_counts(rows: DataFrame) -> DataFrame:
    """Stock rows of each outlet's and material's latest count; a row read twice counts once."""
    keys = ["outlet", "raw_material"]
    unique = rows.dropDuplicates(["source_file", "row_no"])
    latest = unique.groupBy(*keys).agg(F.max("snapshot_time").alias("_latest")) \
                   .select(*[F.col(k).alias(f"_key_{k}") for k in keys], "_latest")
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return unique.join(latest, cond, "inner") \
                 .where(F.col("snapshot_time") == F.col("_latest")) \
                 .select(*unique.columns)


def ingest_current_stock(stream: DataFrame, prepare: Cleaner, store: str, checkpoint: str,
                         available_now: bool = True):
    """Keep, per outlet and material, the stock rows of its latest count.

    Rows are identified by file and position, so a replayed file adds nothing; a material
    missing from a newer count keeps its older rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            ST.merge_batch(prepare(batch), store, _latest_counts)
    return _run(stream, handle, checkpoint, available_now)


def current_stock(spark: SparkSession, store: str) -> DataFrame:
    """The current-stock table: one row per outlet and material, rows of the latest count summed."""
    return ST.read_merged(spark, store, _latest_counts).groupBy("outlet", "raw_material").agg(
        F.sum("existing_stock").cast("decimal(28,4)").alias("existing_stock"),
        F.max("snapshot_time").alias("snapshot_time"))


PUBLISHED_BATCH = "published_batch"


def stream_running_counts(aggregated: DataFrame, store: str, checkpoint: str,
                          keys: Sequence[str], available_now: bool = True):
    """Run a streaming aggregation and keep its current result as a keyed table.

    The aggregation state lives in the checkpoint, so a restart neither loses nor double
    counts.  In update mode each micro-batch emits only the groups it changed, with their
    new totals, which take the place of these groups' earlier ones (the later batch wins).  A
    replayed batch writes the same totals again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            ST.merge_batch(batch.withColumn(PUBLISHED_BATCH, F.lit(batch_id)), store,
                           lambda rows: keep_last(rows, keys, [PUBLISHED_BATCH]))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def running_counts(spark: SparkSession, store: str, keys: Sequence[str]) -> DataFrame:
    """The current result kept by ``stream_running_counts``."""
    return latest_per_key(spark, store, keys, [PUBLISHED_BATCH]).drop(PUBLISHED_BATCH)
