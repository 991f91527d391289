"""Where streaming jobs keep tables and checkpoints, and how they change them safely.

* ``shared_folder`` resolves the cluster-wide checkpoint folder named by the session
  (``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``).  Only a local-mode
  session without one gets a fresh local folder; on a cluster a missing setting is an error,
  because a machine-local folder would not survive the loss of that machine.
* ``write_batch_partition`` commits one micro-batch as one partition folder named by its
  batch id: the commit protocol makes the folder appear whole at job commit, and replaying
  the batch overwrites the same folder with the same rows, so no row is ever added twice.
* A *store* is a folder of tables that change together.  New rows are written to folders of
  their own, which nobody reads until ``publish`` renames one small file that lists the
  folders of every table.  A job stopped at any point leaves the last published state.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from outletlens.session import shared_folder

BATCH_COLUMN = "batch_id"
ROWS = "rows"
# Folders of a merged table after which they are written as one again.
MOST_PARTS = 16


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    base = shared_folder(spark)
    return f"{base.rstrip('/')}/outletlens-runs/{name}/{uuid.uuid4().hex}"


def write_batch_partition(df: DataFrame, table_path: str, batch_id: int,
                          fmt: str = "parquet") -> None:
    """Write ``df`` as the partition ``batch_id=<id>`` of ``table_path``, replacing any earlier
    attempt of the same batch."""
    target = f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    df.write.mode("overwrite").format(fmt).save(target)


def _published_files(spark: SparkSession, store: str):
    """The file system of ``store``, the folder of its published states, and their file names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/published")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return files, folder, sorted(n for n in names if n.endswith(".json"))


def published(spark: SparkSession, store: str) -> dict[str, list[str]]:
    """The folders that make up each table of ``store`` now; none before the first ``publish``."""
    files, folder, names = _published_files(spark, store)
    if not names:
        return {}
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, names[-1]))
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, store: str, tables: dict[str, list[str]]) -> None:
    """Make ``tables`` the state that readers of ``store`` see, all at once.

    One job at a time may change a store.  Folders that are no longer listed stay on disk, as
    someone may still be reading them.
    """
    files, folder, names = _published_files(spark, store)
    number = int(names[-1].split(".")[0]) + 1 if names else 0
    path = spark._jvm.org.apache.hadoop.fs.Path
    draft, final = path(folder, f"draft-{uuid.uuid4().hex}"), path(folder, f"{number:012d}.json")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(tables).encode()))
    stream.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"{store} was changed by another job")


def write_part(df: DataFrame, store: str) -> str:
    """Write ``df`` to a new folder of ``store`` that belongs to no table until published."""
    part = f"{store.rstrip('/')}/parts/{uuid.uuid4().hex}"
    df.write.parquet(part)
    return part


def read_parts(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*parts)


def merge_batch(batch: DataFrame, store: str, resolve: Callable[[DataFrame], DataFrame]) -> str:
    """Add ``batch`` to the table of ``store`` and return the folder of its rows.

    ``resolve`` picks the rows to keep from all rows ever merged, and must give the same when
    applied to its own result or to repeated rows: then a batch merged again changes nothing.
    It is applied on reading (``read_merged``), so a batch costs what its own rows cost; every
    ``MOST_PARTS`` batches the table is written anew with the rows it keeps.
    """
    spark = batch.sparkSession
    added = write_part(batch, store)
    parts = [*published(spark, store).get(ROWS, []), added]
    if len(parts) > MOST_PARTS:
        parts = [write_part(resolve(read_parts(spark, parts)), store)]
    publish(spark, store, {ROWS: parts})
    return added


def read_merged(spark: SparkSession, store: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that the table of ``store`` holds now."""
    return resolve(read_parts(spark, published(spark, store)[ROWS]))
