"""Results do not depend on how tables are stored or on the session's time zone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from outletlens import jobs
from outletlens.functions import timeparts
from outletlens.streaming import jobs as stream_jobs


def test_streams_read_tables_kept_as_folders(spark, sf_dir, scratch_dir):
    for name in ("stock_export", "outlet_directory"):
        spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(scratch_dir, f"{name}.parquet"))
    streamed = stream_jobs.stock_stream_ingest(spark, scratch_dir)
    loaded = jobs.stock_load(spark, sf_dir)
    assert streamed.count() == loaded.count()
    assert streamed.select(loaded.columns).exceptAll(loaded).isEmpty()


def test_gaps_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(timeparts.gap_seconds(
            F.expr("timestamp_ntz'2022-03-13 02:30:00'"), F.expr("timestamp_ntz'2022-03-13 04:00:00'")).alias("gap")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.gap == 5400


def test_dates_of_workbook_cells_are_kept(spark):
    texts = spark.createDataFrame([("2022-08-05",), ("2022-08-05 00:00:00",), ("5 Aug",), (None,)], "t string")
    found = [str(r.d) for r in texts.select(timeparts.parse_date("t").alias("d")).collect()]
    assert found == ["2022-08-05", "2022-08-05", "None", "None"]
