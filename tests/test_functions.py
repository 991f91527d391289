"""Boundary cases of the column functions, worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from outletlens.functions import text as T
from outletlens.functions import timeparts as TP
from outletlens.plans import loads as L

BASE = dt.datetime(2022, 8, 5, 12, 0, 0)

# gap d in seconds -> (slot_to_delivery, status, dispatch_to_delivery, slot_to_dispatch,
#                      packing_duration, bucket)
GAP_CASES = [
    (0, 0.00, "Deliver on time", 0.00, 0.00, 0.00, "10 min"),
    (59, 0.00, "Deliver on time", 0.00, 0.00, 0.00, "10 min"),
    (60, 0.01, "Delay", 0.01, 0.01, 0.01, "10 min"),
    (659, 0.10, "Delay", 0.10, 0.10, 0.10, "10 min"),
    (660, 0.11, "Delay", 0.11, 0.11, 0.11, "20 min"),
    (3600, 1.00, "Delay", 1.00, 1.00, 1.00, "60 min"),
    (3900, 1.05, "Delay", 1.05, 1.05, 1.05, "1 hr 10 min"),
    (10800, 3.00, "Delay", 3.00, 3.00, 3.00, "3 hr"),
    (10860, 3.01, "Delay", 3.01, 3.01, 3.01, "3 hr 10 min"),
    (-30, 0.00, "Deliver on time", None, 0.00, 23.59, "3 hr 10 min"),
    (-300, -0.05, "Deliver on time", None, -0.05, 23.55, "3 hr 10 min"),
    (86400, 0.00, "Deliver on time", None, None, 0.00, "10 min"),
    (90000, 1.00, "Delay", None, None, 1.00, "60 min"),
    (-90000, -1.00, "Deliver on time", None, -1.00, 23.00, "3 hr 10 min"),
]


def _text(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def gaps(spark):
    rows = [(d, _text(BASE), _text(BASE + dt.timedelta(seconds=d))) for d, *_ in GAP_CASES]
    rows.append((None, _text(BASE), None))
    df = spark.createDataFrame(rows, "d int, start string, stop string")
    start = TP.parse_timestamp(F.col("start"))
    stop = TP.parse_timestamp(F.col("stop"))
    out = df.select(
        "d",
        TP.slot_to_delivery(start, stop).alias("slo_del"),
        TP.delivery_status(TP.slot_to_delivery(start, stop)).alias("status"),
        TP.dispatch_to_delivery(start, stop).alias("dip_del"),
        TP.slot_to_dispatch(start, stop).alias("dip_slo"),
        TP.dispatch_to_ready(start, stop).alias("rpick_dip"),
        TP.packing_duration(start, stop).alias("pack"),
        TP.duration_bucket(TP.wrapped_gap(start, stop)).alias("bucket"),
    )
    return {r["d"]: r for r in out.collect()}


@pytest.mark.parametrize("case", GAP_CASES, ids=[str(c[0]) for c in GAP_CASES])
def test_duration_boundaries(gaps, case):
    d, slo_del, status, dip_del, dip_slo, pack, bucket = case
    r = gaps[d]
    assert r["slo_del"] == slo_del
    assert r["status"] == status
    assert r["dip_del"] == dip_del
    assert r["dip_slo"] == dip_slo and r["rpick_dip"] == dip_slo
    assert r["pack"] == pack
    assert r["bucket"] == bucket


def test_no_negative_zero(gaps):
    import math
    assert math.copysign(1.0, gaps[-30]["slo_del"]) == 1.0


def test_missing_time_gives_nulls(gaps):
    r = gaps[None]
    assert all(r[c] is None for c in ("slo_del", "status", "dip_del", "dip_slo", "pack", "bucket"))


def test_parse_timestamp_rejects_bad_text(spark):
    rows = [("2022-08-05 10:11:12",), ("2022-02-30 10:00:00",), ("",), ("05-08-2022 10:11",),
            (None,), ("2022-03-13 02:30:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(TP.parse_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2022, 8, 5, 10, 11, 12), None, None, None, None,
                   dt.datetime(2022, 3, 13, 2, 30)]


def test_parse_day_month_name(spark):
    rows = [("1 Jan 2022 10:07:56",), ("12 aug 2022 00:00:01",), ("31 Foo 2022 10:00:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(TP.parse_timestamp(F.col("s"), TP.DAY_MONTH_NAME_TIMESTAMP)).collect()]
    assert got == [dt.datetime(2022, 1, 1, 10, 7, 56), dt.datetime(2022, 8, 12, 0, 0, 1), None]


def _one_column(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_classify_channel(spark):
    got = _one_column(spark, ["Swiggy via Zomato", "Swiggy 2", "zomato", None],
                      T.classify_channel)
    assert got == ["Zomato", "Swiggy", "Autiler", "Autiler"]


def test_amount_or_zero(spark):
    got = _one_column(spark, ["-", None, "-5", "12.5"], T.amount_or_zero)
    assert [float(x) for x in got] == [0.0, 0.0, -5.0, 12.5]


def test_quantity_or_null(spark):
    got = _one_column(spark, ["-", "0", None, "-2", "n/a"], T.quantity_or_null)
    assert [None if x is None else float(x) for x in got] == [None, None, None, -2.0, None]


def test_banner_outlet(spark):
    got = _one_column(spark, ["Brand (Powai)", "Brand ( Powai )", "Brand", "Brand (Vashi) (old)",
                              None], T.banner_outlet)
    assert got == ["Powai", "Powai ", "", "Vashi", ""]


def test_filename_outlet_id(spark):
    got = _one_column(spark, ["my_dir/stock_21305-2022-08-05.csv", "stock_21305.csv",
                              "stockfile-31877-0000005.csv", "a_b/stock_x-1.csv"],
                      T.filename_outlet_id)
    assert got == [21305, None, None, None]


def test_replace_alias(spark):
    got = _one_column(spark, ["Harbour-E", "Harbour-E ", None],
                      lambda c: T.replace_alias(c, T.CONSUMPTION_OUTLET_ALIASES))
    assert got == ["Harbour East", "Harbour-E ", None]


def test_contains_marker(spark):
    got = _one_column(spark, ["17", "17 Cancelled", "17 cancelled", None], T.contains_marker)
    assert got == [False, True, False, False]


def test_normalize_month():
    assert [TP.normalize_month(m) for m in ["august", "AUG", "Agu", " sep "]] == \
        ["Aug", "Aug", "Aug", "Sep"]


def test_month_label_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2022, 8, 7),), (None,)], "d date")
    got = df.select(TP.month_label("d"), TP.iso_weekday("d")).collect()
    assert tuple(got[0]) == ("Aug", 7) and tuple(got[1]) == (None, None)


def test_export_formats_and_parts(spark):
    df = spark.createDataFrame([("2022-08-05 09:07:59",)], "s string")
    ts = TP.parse_timestamp(F.col("s"))
    r = df.select(TP.format_timestamp(ts, "MM/dd/yyyy HH:mm"), TP.format_timestamp(ts, "ddMMyy"),
                  TP.snapshot_minute(dt.datetime(2022, 8, 5, 22, 8, 31)),
                  TP.date_from_parts(2022, 8, 5), TP.date_from_parts(2022, 2, 30)).first()
    assert tuple(r) == ("08/05/2022 09:07", "050822", dt.datetime(2022, 8, 5, 22, 8),
                        dt.date(2022, 8, 5), None)


def test_delivery_cells_are_typed_in_a_method_that_the_jvm_compiles(spark, capsys):
    cells = ", ".join(f"{c} string" for c in [*L.RAW_DELIVERY_COLUMNS, "source_file"])
    raw = spark.createDataFrame([], f"{cells}, row_no int")
    L.delivery_parsed(raw).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_second_60_is_the_next_minute(spark):
    texts = [("2022-08-31 23:59:60", "31 aug 2022 23:59:60"), ("2022-08-31 23:59:61", "31 Aug 2022 23:59:61"),
             ("2022-08-31 24:00:00", "31 ugS 2022 10:00:00"), ("2022-02-30 10:00:00", "0 Feb 2022 10:00:00")]
    read = spark.createDataFrame(texts, "iso string, named string").select(
        TP.parse_timestamp("iso"), TP.parse_timestamp("named", TP.DAY_MONTH_NAME_TIMESTAMP)).collect()
    assert [tuple(r) for r in read] == [(dt.datetime(2022, 9, 1),) * 2] + [(None, None)] * 3
