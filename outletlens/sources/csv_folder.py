"""Read a folder of exported CSV files into a raw feed table.

Every cell is read as text.  Columns bind by header name (delivery and kitchen exports) or
by position (stock uploads).  Files whose headers differ, for instance with the same
columns in another order, are aligned by name; a column a file lacks is null, and duplicate
rows stay.

Binding by name takes one scan of the folder: each file's header record is read on the
executors (only the file's start), the folder is parsed once by position, and each
row's cells are picked by the positions its own file's header gives.  Only the distinct
header layouts (a handful) reach the Spark driver; the list of files never does.

Each row carries ``source_file`` (the file's path), ``row_no`` (its record number, the
header being 1) and ``file_modified`` (the file's modification time as wall-clock time).
Row numbers are computed without a shuffle by file: a record's number is its position
within its file split plus the number of records in the earlier splits of the same file,
both derived from small per-split aggregates.  A single very large file is therefore no
bottleneck.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, StringType, StructField, StructType, TimestampNTZType,
)


def snake_case(header: str) -> str:
    """Exported header to column name: ``Distance(m)`` -> ``distance_m``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


# A cell, and a whole first record with the line end after it; quoted cells may hold line breaks.
_CELL = rb'(?:"(?:[^"]|"")*+"[^,\r\n]*+|(?!")[^,\r\n]*+)'
_FIRST_RECORD = re.compile(_CELL + rb"(?:," + _CELL + rb")*+(?=[\r\n])")


def _first_record(stream) -> str:
    """The first record of an open CSV file, however long; no more of the file is read than needed."""
    head = b""
    while chunk := stream.read(max(65536, len(head))):
        head = (head + chunk).removeprefix(b"\xef\xbb\xbf")
        if found := _FIRST_RECORD.match(head):
            head = found[0]
            break
    return head.decode("utf-8", errors="replace")


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Header record of each listed file, read through the file system named by its URI."""
    import pyarrow.fs as pafs

    from urllib.parse import quote

    for batch in batches:
        headers = []
        for path in batch["path"]:
            fs, inner = pafs.FileSystem.from_uri(quote(path, safe=":/@"))
            with fs.open_input_stream(inner) as stream:
                headers.append(_first_record(stream))
        yield pd.DataFrame({"path": batch["path"], "header": headers})


def file_headers(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """(path, header record) of every matching file; only each file's first bytes are read."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .load(folder).select("path"))
    return listing.mapInPandas(_first_lines, "path string, header string")


def _parse_header(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line, newline=""))) if line else []


def decoded_path(col) -> F.Column:
    """A file URI as Spark's file metadata gives it (percent-encoded) turned back into the
    path as the file system names it; a literal ``+`` stays ``+``."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def _with_position(df: DataFrame, first_record: int = 2) -> DataFrame:
    """Add ``source_file``, ``row_no`` and ``file_modified`` straight after the scan.

    ``first_record`` is the number of the first record the scan returns for a file: 2 when
    the header line was consumed by the reader, 1 when it is returned as a row.
    """
    meta = df.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    blocks = meta.groupBy("_path", "_block").agg(F.min("_seq").alias("_first_seq"),
                                                 F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_path").orderBy("_block") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    joined = meta.join(blocks.drop("_rows"), ["_path", "_block"], "inner")
    row_no = (F.col("_offset") + (F.col("_seq") - F.col("_first_seq")) + first_record).cast("int")
    return joined.select(
        "*", decoded_path(F.col("_path")).alias("source_file"), row_no.alias("row_no"),
        F.col("_mtime").cast("timestamp_ntz").alias("file_modified"),
    ).drop("_path", "_block", "_mtime", "_seq", "_first_seq", "_offset")


def _scan(spark: SparkSession, folder: str, glob: str, names: Sequence[str], header: bool,
          multi_line: bool) -> DataFrame:
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return (spark.read.schema(schema)
            .options(header=header, escape='"', multiLine=multi_line, mode="PERMISSIVE",
                     pathGlobFilter=glob)
            .csv(folder))


def _unique(names: list[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}_{k}")
        seen[n] = k + 1
    return out


def _empty(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    schema = schema.add("source_file", StringType()).add("row_no", IntegerType()) \
                   .add("file_modified", TimestampNTZType())
    return spark.createDataFrame([], schema)


def read_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str],
                    by_name: bool = True, glob: str = "*.csv", multi_line: bool = True,
                    header_names=snake_case) -> DataFrame:
    """Raw feed table of every ``glob`` file directly inside ``folder``.

    ``columns`` are the wanted column names.  With ``by_name`` each file's header, turned
    into names by ``header_names``, decides which cell is which column; otherwise cells bind
    by position.  ``multi_line`` allows quoted line breaks (long free-text cells) at the
    cost of reading each file in one task.  An empty folder gives an empty table.
    """
    headers = file_headers(spark, folder, glob)
    # The distinct header layouts: a handful of short strings, whatever the file count.
    layouts = [r[0] for r in headers.select("header").distinct().collect()]
    if not layouts:
        return _empty(spark, columns)
    if not by_name:
        scanned = _with_position(_scan(spark, folder, glob, list(columns), True, multi_line))
        return scanned.select(*columns, "source_file", "row_no", "file_modified")
    names = {h: _unique([header_names(x) for x in _parse_header(h)]) for h in layouts}
    width = max(1, max(len(v) for v in names.values()))
    cells = [f"_cell{i}" for i in range(width)]
    # One row per layout, already held by the Spark driver: a proven, tiny broadcast.
    layout_names = F.broadcast(spark.createDataFrame(
        [(h, n) for h, n in names.items()], "header string, _names array<string>"))
    # The file listing names files as the file system does, like ``source_file``.
    file_layouts = headers.join(layout_names, "header").select(
        F.col("path").alias("_layout_path"), "_names")
    scanned = _with_position(_scan(spark, folder, glob, cells, False, multi_line), first_record=1)
    rows = scanned.where(F.col("row_no") > 1) \
                  .join(file_layouts, F.col("source_file") == F.col("_layout_path"), "inner")
    cell_array = F.array(*[F.col(c) for c in cells])
    picked = []
    for c in columns:
        position = F.array_position(F.col("_names"), F.lit(c)).cast("int")
        cell = F.when(position > 0, F.element_at(cell_array, position))
        # A header cell with a bare line feed hides from the parser that lines end in CR LF.
        whole = F.when(cell.endswith("\r"), F.nullif(F.rtrim(cell, F.lit("\r")), F.lit(""))).otherwise(cell)
        picked.append(whole.alias(c))
    return rows.select(*picked, "source_file", "row_no", "file_modified")
