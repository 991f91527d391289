"""Hand-made cases of the standing reports and their file outputs."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from outletlens.plans import reports as R
from outletlens.sources import sinks

DAY = dt.date(2022, 8, 5)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_no string, client_order_id string, "
                                       "order_date date, channel string")


def _usage(spark, rows):
    return spark.createDataFrame(rows, "order_no string, outlet string, raw_material string, "
                                       "rm_qty double") \
        .withColumn("rm_qty", F.col("rm_qty").cast("decimal(18,4)"))


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "order_id string, payment_mode string")


def test_equal_labels_stay_separate_rows(spark):
    orders = _orders(spark, [("1", "C1", DAY, "Zomato"), ("2", "C2", DAY, "Zomato")])
    usage = _usage(spark, [("1", "Powai", "Onion", 1.0), ("2", "Powai", "Onion", 2.0)])
    deliveries = _deliveries(spark, [("C2", "online")])
    rows = R.composite_item_report(orders, usage, deliveries, DAY).collect()
    assert len(rows) == 2
    assert {r["composite_item_name"] for r in rows} == {"050822 Food item - Zomato_online"}
    assert sorted(float(r["mapped_quantity"]) for r in rows) == [1.0, 2.0]


def test_repeated_deliveries_multiply(spark):
    orders = _orders(spark, [("1", "C1", DAY, "Swiggy")])
    usage = _usage(spark, [("1", " Powai ", "Onion", 3.0)])
    deliveries = _deliveries(spark, [("C1", "cash"), ("C1", "cash")])
    r = R.composite_item_report(orders, usage, deliveries, DAY).first()
    assert float(r["mapped_quantity"]) == 6.0 and r["outlet"] == "Powai"
    assert r["composite_item_name"] == "050822 Food item - Swiggy_cash"
    assert (r["sales_account"], r["tax_percentage"], r["source"], r["unit"], r["sku"]) == \
        ("Sales", 5, 1, "pcs", "")


def test_no_match_gives_empty_typed_report(spark):
    orders = _orders(spark, [("1", "C1", DAY, "Swiggy")])
    out = R.composite_item_report(orders, _usage(spark, [("1", "P", "Onion", 1.0)]),
                                  _deliveries(spark, []), dt.date(2021, 1, 1))
    assert out.count() == 0 and out.columns == R.COMPOSITE_ITEM_COLUMNS
    assert dict(out.dtypes)["mapped_quantity"] == "decimal(28,4)"


def test_report_file_is_one_sorted_csv(spark, scratch_dir):
    orders = _orders(spark, [(str(i), f"C{i}", DAY, "Zomato") for i in range(30)])
    usage = _usage(spark, [(str(i), "Powai", f"M{i % 7}", 1.0) for i in range(30)])
    report = R.composite_item_report(orders, usage, _deliveries(spark, []), DAY)
    path = os.path.join(scratch_dir, sinks.report_file_name("bom", DAY, DAY))
    sinks.write_report_csv(report, path, R.COMPOSITE_ITEM_HEADERS, sort_by=["mapped_items"])
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",")[0] == "Composite Item Name"
    materials = [ln.split(",")[-3] for ln in lines[1:]]
    assert materials == sorted(materials) and len(materials) == 7


def test_backfill_writes_one_folder_per_date(spark, scratch_dir):
    days = [DAY, DAY + dt.timedelta(days=1)]
    orders = _orders(spark, [(str(i), None, days[i % 2], "Autiler") for i in range(6)])
    usage = _usage(spark, [(str(i), "Vashi", "Salt", 0.5) for i in range(6)])
    out = R.composite_item_backfill(orders, usage, _deliveries(spark, []))
    sinks.write_per_date(out, os.path.join(scratch_dir, "bf"), "order_date")
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch_dir, "bf", "order_date=*"))) == \
        ["order_date=2022-08-05", "order_date=2022-08-06"]


def test_backfill_with_missing_ids_and_repeated_deliveries(spark):
    orders = _orders(spark, [("1", "C1", DAY, "Zomato"), ("2", None, DAY, "Zomato"), ("3", None, DAY, "Zomato"),
                             (None, "C1", DAY, "Zomato"), ("4", "C4", None, "Zomato"), ("5", "C5", DAY, "Zomato")])
    usage = _usage(spark, [("1", "Vashi", "Onion", 1.0), ("1", "Vashi", "Onion", 2.0), ("1", "Vashi", None, 4.0),
                           ("2", "Vashi", "Onion", 8.0), ("3", "Vashi", "Onion", None), (None, "Vashi", "Onion", 16.0),
                           ("4", "Vashi", "Onion", 32.0), ("6", "Vashi", "Onion", 64.0)])
    deliveries = _deliveries(spark, [("C1", "cash"), ("C1", "cash"), ("C1", None), (None, "card"), ("C4", "card")])
    rows = R.composite_item_backfill(orders, usage, deliveries).collect()
    # Order 1 counts once for each of its three delivery rows, orders 2 and 3 have none.
    name = "050822 Food item - Zomato_"
    assert [r["mapped_items"] for r in rows] == ["Onion", "Onion", None, None]
    assert sorted((r["composite_item_name"], r["mapped_items"] or "", float(r["mapped_quantity"])) for r in rows) == [
        (name + "cash", "", 8.0), (name + "cash", "Onion", 6.0), (name + "online", "", 4.0), (name + "online", "Onion", 11.0)]


def test_backfill_files_equal_the_daily_reports(spark, scratch_dir):
    days = [DAY, DAY + dt.timedelta(days=1)]
    orders = _orders(spark, [(str(i), f"C{i}", days[i % 2], "Zomato") for i in range(40)])
    usage = _usage(spark, [(str(i), "Powai", f"M{i * 7 % 11}", 1.0) for i in range(40)])
    none = _deliveries(spark, [])
    folder = R.export_composite_item_backfill(R.composite_item_backfill(orders, usage, none), scratch_dir)
    for day in days:
        daily = R.export_composite_item_report(
            R.composite_item_report(orders, usage, none, day), scratch_dir, day)
        [one], [other] = (glob.glob(os.path.join(p, "part-*.csv")) for p in (f"{folder}/order_date={day}", daily))
        with open(one) as a, open(other) as b:
            assert a.read() == b.read()


def test_stock_report_adds_snapshots(spark):
    stock = spark.createDataFrame(
        [("Onion", 10.0, dt.datetime(2022, 8, 1, 22, 0), "Powai"),
         ("Onion", 8.0, dt.datetime(2022, 8, 2, 22, 0), "Powai"),
         ("Onion", 5.0, dt.datetime(2022, 8, 3, 0, 0), "Powai"),
         ("Basil", 1.0, dt.datetime(2022, 8, 1, 22, 0), "Powai")],
        "raw_material string, existing_stock double, snapshot_time timestamp_ntz, outlet string") \
        .withColumn("existing_stock", F.col("existing_stock").cast("decimal(18,4)"))
    cats = spark.createDataFrame([("Onion", "Vegetables")], "name string, category string")
    rows = R.stock_report(stock, cats, dt.date(2022, 8, 1), dt.date(2022, 8, 2)).collect()
    assert [(r["raw_material"], float(r["existing_stock"])) for r in rows] == [("Onion", 18.0)]


def test_delivery_freshness_uses_numeric_days(spark):
    rows = [("A", 2022, "Aug", 2), ("B", 2022, "Aug", 25), ("C", 2022, "Aug", 25),
            ("D", 2023, "Aug", 3), ("E", 2022, "Sep", 30)]
    df = spark.createDataFrame(rows, "outlet string, year int, month string, day int")
    got = [tuple(r) for r in R.delivery_freshness(df, "AUGUST").collect()]
    assert got == [(25, 1, "B"), (25, 2, "C")]
    got = [tuple(r) for r in R.delivery_freshness(df, "agu", 2023).collect()]
    assert got == [(3, 1, "D")]
    assert R.delivery_freshness(df, "march").count() == 0


def test_days_of_cover(spark):
    from outletlens.plans import stock_metrics as ST
    latest = spark.createDataFrame(
        [("Powai", "Onion", dt.datetime(2022, 8, 5, 22, 0), 12.0),
         ("Powai", "Salt", dt.datetime(2022, 8, 5, 22, 0), 3.0),
         ("Vashi", "Onion", dt.datetime(2022, 8, 4, 22, 0), 1.0)],
        "outlet string, raw_material string, snapshot_time timestamp_ntz, existing_stock double") \
        .withColumn("existing_stock", F.col("existing_stock").cast("decimal(28,4)"))
    forecast = spark.createDataFrame(
        [("Powai", "Onion", DAY + dt.timedelta(days=k), 2.0 + k) for k in range(1, 3)]
        + [("Vashi", "Onion", DAY + dt.timedelta(days=1), 0.0)],
        "outlet string, raw_material string, forecast_date date, forecast_rm_qty double")
    got = [(r["outlet"], r["raw_material"], r["days_of_cover"])
           for r in ST.stock_days_of_cover(latest, forecast).collect()]
    assert got == [("Powai", "Onion", 12.0 / 3.5), ("Powai", "Salt", None), ("Vashi", "Onion", None)]


def test_range_report_file_carries_its_dates(spark, scratch_dir):
    stock = spark.createDataFrame(
        [("Onion", 10.0, dt.datetime(2022, 8, 1, 22, 0), "Powai"), ("Onion", 2.0, dt.datetime(2022, 8, 1, 22, 0), "Vashi"),
         ("Salt", 3.0, dt.datetime(2022, 8, 1, 22, 0), "Powai")],
        "raw_material string, existing_stock double, snapshot_time timestamp_ntz, outlet string") \
        .withColumn("existing_stock", F.col("existing_stock").cast("decimal(18,4)"))
    cats = spark.createDataFrame([("Onion", "Vegetables"), ("Salt", "Spices")], "name string, category string")
    start, end = dt.date(2022, 8, 1), dt.date(2022, 8, 2)
    path = R.export_range_report(R.stock_report(stock, cats, start, end), scratch_dir, "stock",
                                 start, end, R.STOCK_REPORT_ORDER)
    assert path.endswith("stock_2022-08-01_2022-08-02")
    [part] = glob.glob(os.path.join(path, "part-*.csv"))
    with open(part) as fh:
        assert fh.read().splitlines() == ["Raw Material,Existing Stock,Outlet,Category",
                                          "Onion,10.0000,Powai,Vegetables", "Salt,3.0000,Powai,Spices",
                                          "Onion,2.0000,Vashi,Vegetables"]


def test_file_sinks_do_not_replace_existing_paths(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    df = spark.createDataFrame([("a", 1)], "k string, n int")
    path = os.path.join(scratch_dir, "copy")
    sinks.write_clean_copy(df, path)
    with pytest.raises(AnalysisException):
        sinks.write_clean_copy(df, path)
    sinks.write_clean_copy(df, path, mode="overwrite")
    assert spark.read.csv(path, header=True).count() == 1
