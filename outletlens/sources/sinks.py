"""Writing cleaned batches, reports and tables.

* ``write_clean_copy`` keeps a CSV copy of a cleaned batch for people who open it in a
  spreadsheet: header row, empty strings kept empty, quotes doubled, no trimming.
* ``write_report_csv`` writes a sorted report as a single CSV file, optionally with the
  headers the receiving system expects.  Reports are aggregates, small by construction.
* ``write_per_date`` writes one CSV folder per date value (back-filled daily exports).
* ``append_table`` commits a batch to a Parquet table as the partition ``load_id=<id>``:
  the partition appears whole when the write job commits, and writing the same load again
  replaces that partition (and only it), so a retried load never duplicates rows.

The file sinks refuse to replace an existing path unless the caller asks for it with
``mode="overwrite"``; the only folders replaced without asking are a load's own partitions.
* ``append_jdbc`` appends to a database table in one transaction per partition; pass a
  single partition (the default) for an all-or-nothing load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "emptyValue": "", "escape": '"', "quoteAll": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd"}

LOAD_COLUMN = "load_id"


def write_clean_copy(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV copy of ``df`` to ``path`` (one file per task)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _sorted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in columns]) if columns else df


def write_report_csv(df: DataFrame, path: str, headers: Sequence[str] | None = None,
                     mode: str = "errorifexists", sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path`` as one CSV file, sorted by ``sort_by``."""
    out = _sorted(df.repartition(1), sort_by)
    out = out.toDF(*headers) if headers is not None else out
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_per_date(df: DataFrame, path: str, date_col: str, mode: str = "errorifexists",
                   headers: Sequence[str] | None = None, sort_by: Sequence[str] = ()) -> None:
    """One CSV file per value of ``date_col`` under ``path`` (``<date_col>=<value>``).

    Each file is sorted by ``sort_by``; ``headers`` name its columns, ``date_col`` left out.
    """
    out = _sorted(df.repartition(date_col), [date_col, *sort_by])
    if headers is not None:
        names = iter(headers)
        out = out.toDF(*[c if c == date_col else next(names) for c in out.columns])
    out.write.mode(mode).partitionBy(date_col) \
      .options(**CSV_OPTIONS).csv(path)


def append_table(df: DataFrame, table_path: str, load_id: str) -> str:
    """Commit ``df`` as the partition ``load_id=<load_id>`` of the Parquet table."""
    target = f"{table_path.rstrip('/')}/{LOAD_COLUMN}={load_id}"
    df.write.mode("overwrite").parquet(target)
    return target


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                partitions: int = 1) -> None:
    """Append to a database table through JDBC, ``partitions`` transactions at a time."""
    df.coalesce(partitions).write.mode("append").jdbc(url, table, properties=properties or {})


def report_file_name(prefix: str, start, end) -> str:
    """Name of a range report file that carries its two dates, e.g. ``usage_2022-08-01_2022-08-15``."""
    return f"{prefix}_{start.isoformat()}_{end.isoformat()}"
