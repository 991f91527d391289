"""Reports on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from outletlens.plans import daily_load as DL
from outletlens.plans import loads as L
from outletlens.plans.corrections import composite_item_corrections
from outletlens.plans.dishes import dish_portions_left, dishes_ordered_together, recipe_differences
from outletlens.plans.kitchen_peaks import kitchen_peak_load_daily
from outletlens.plans.order_follow_up import order_journey, order_outages, platform_settlement
from outletlens.plans.order_history import order_versions
from outletlens.plans.sales_journal import sales_journal_daily
from outletlens.plans.stock_variance import stock_variance_daily
from outletlens.sources import tables as TB
from outletlens.streaming import storage as ST
from tests.conftest import rows_of

UNITS = "raw_material string, unit string, factor long"


def day(n, hour=0, minute=0):
    return dt.datetime(2022, 8, n, hour, minute)


def table(spark, columns, rows):
    return spark.createDataFrame(rows, columns)


def test_stock_variance(spark):
    units = table(spark, UNITS, [("Onion", "kg", 1000), ("Onion", "g", 1), ("Egg", "pcs", 1)])
    stock = table(spark, "outlet string, snapshot_time timestamp_ntz, raw_material string, unit string, "
                         "existing_stock decimal(18,4)", [
        ("Hill ", day(1, 9), "Onion", "kg", Decimal(99)),         # replaced by the day's later count
        ("Hill", day(1, 22), "Onion", "kg", Decimal(5)),
        ("Hill", day(1, 22), "Onion", "g", Decimal(500)),
        ("Hill", day(3, 22), "Egg", "pcs", Decimal(12)),          # no onions counted: none left or forgotten
        ("Hill", day(3, 23), "Salt", "sack", Decimal(7)),         # no factor, so not a count
        ("Hill", day(4, 22), "Onion", "kg", Decimal(3)),
        ("0", day(4, 22), "Onion", "kg", Decimal(3))])
    usage = table(spark, "outlet string, order_date date, raw_material string, unit string, rm_qty decimal(18,4)", [
        ("Hill", day(1).date(), "Onion", "kg", Decimal(9)),       # before the count of its day
        ("Hill", day(2).date(), "Onion", "g", Decimal(700)),
        ("Hill", day(4).date(), "Onion", "kg", Decimal(1)),
        ("Hill", day(4).date(), "Onion", "bag", Decimal(1)),
        ("Hill", day(5).date(), "Onion", "kg", Decimal(1)),
        ("Bay", day(2).date(), "Onion", "kg", Decimal(1))])
    found = sorted((r["day"].day, r["raw_material"], r["counted"], r["previous_day"] and r["previous_day"].day, r["previous"],
                    r["used"], r["unconverted"], r["expected"], r["variance"])
                   for r in stock_variance_daily(stock, usage, units).collect())
    assert found == [(1, "Onion", 5500, None, None, None, None, None, None),
                     (3, "Egg", 12, None, None, None, None, None, None),
                     (3, "Onion", None, 1, 5500, 700, 0, 4800, None),
                     (4, "Egg", None, 3, 12, 0, 0, 12, None),
                     (4, "Onion", 3000, 1, 5500, 1700, 1, 3800, -800)]


def test_kitchen_peaks_run_past_midnight(spark):
    rows = [(1, "Hill", day(1, 10), day(1, 11)), (1, "Hill", day(1, 11), day(1, 12)),   # one ends as the next begins
            (1, "Hill", day(1, 23), day(4, 1)), (1, "Hill", day(1, 23, 30), day(2, 0)),  # the second never sees day 2
            (1, "Hill", day(4, 0, 30), day(4, 2)), (1, "Hill", day(5, 9), day(5, 9)), (1, "Hill", day(6, 9), day(6, 8)),
            (90, "0", day(1, 10), day(1, 11)), (91, "0", day(1, 10), day(1, 11))]
    packing = table(spark, "restaurant_id int, outlet string, accepted_time timestamp_ntz, mark_ready_time timestamp_ntz", rows)
    found = sorted((r["restaurant_id"], r["day"].day, r["peak"], r["peak_at"]) for r in kitchen_peak_load_daily(packing).collect())
    assert found == [(1, 1, 2, day(1, 23, 30)), (1, 2, 1, day(2)), (1, 3, 1, day(3)), (1, 4, 2, day(4, 0, 30)),
                     (90, 1, 1, day(1, 10)), (91, 1, 1, day(1, 10))]


def test_kitchen_peaks_at_midnight_and_without_a_kitchen(spark):
    rows = [(1, "Hill", day(1, 22), day(2)), (1, "Hill", day(1, 23), day(2, 5)), (1, "Hill", day(2), day(2, 1)),  # one for one at midnight
            (1, "Hill", day(2, 3), day(2, 4)), (1, "Hill", day(2, 3), day(2, 4)),
            (2, "Bay", day(1, 23), day(2, 1)), (2, "Bay", day(2, 1), day(2, 2)),    # as many at 01:00 as at midnight
            (3, "Bay", day(1, 9), day(1, 10)), (3, "Bay", day(1, 9), day(1, 10)),   # the same row twice
            (3, "Bay", day(1, 23), day(2)), (3, "Bay", day(2, 8), None), (3, "Bay", None, day(2, 8)),
            (None, "0", day(1, 9), day(1, 11)), (None, "0", day(1, 10), day(1, 12)), (4, None, day(1, 9), day(3))]
    packing = table(spark, "restaurant_id int, outlet string, accepted_time timestamp_ntz, mark_ready_time timestamp_ntz", rows)
    found = {(r["restaurant_id"], r["day"].day): (r["outlet"], r["peak"], r["peak_at"]) for r in kitchen_peak_load_daily(packing).collect()}
    assert found == {(1, 1): ("Hill", 2, day(1, 23)), (1, 2): ("Hill", 3, day(2, 3)), (2, 1): ("Bay", 1, day(1, 23)), (2, 2): ("Bay", 1, day(2)),
                     (3, 1): ("Bay", 2, day(1, 9)), (None, 1): ("0", 2, day(1, 10)), (4, 1): (None, 1, day(1, 9)), (4, 2): (None, 1, day(2))}
    assert kitchen_peak_load_daily(packing.limit(0)).count() == 0


def test_order_versions(spark):
    one, two = Decimal(1), Decimal(2)
    rows = [("7", one, None, None, None, "Success", day(1), "a", 6), ("7", one, None, None, None, "Success", day(2), "b", 6),
            ("7", two, None, None, None, "Success", day(3), "c", 6), ("7", one, None, None, None, "Success", day(3), "c", 9),
            ("8", one, None, None, None, None, day(1), "a", 7)]
    states = table(spark, "order_no string, my_amount decimal(18,4), total_discount decimal(18,4), delivery_charge "
                          "decimal(18,4), container_charge decimal(18,4), status string, file_modified timestamp_ntz, "
                          "source_file string, sheet_row int", rows)

    def versions(df):
        return [(r["order_no"], r["version"], r["my_amount"], r["valid_from"], r["valid_to"], r["source_file"])
                for r in order_versions(df).orderBy("order_no", "version").collect()]

    assert versions(states) == [("7", 1, 1, day(1), day(3), "a"), ("7", 2, 2, day(3), day(3), "c"),
                                ("7", 3, 1, day(3), None, "c"), ("8", 1, 1, day(1), None, "a")]
    # A late workbook puts a cancellation between two rows that agree.
    late = states.where("sheet_row = 6 AND source_file = 'a'").withColumn("status", F.lit("Cancelled")).withColumn(
        "file_modified", F.expr("file_modified + interval 12 hours")).withColumn("source_file", F.lit("late"))
    assert [v[5] for v in versions(states.unionByName(late))] == ["a", "late", "b", "c", "c", "a"]


def test_recipes_and_dishes(spark):
    rows = [("1", "Hill", "Dal", 1, "Onion", 100, "g"), ("2", "Hill", "Dal", 2, "Onion", Decimal("0.2"), "kg"),
            ("3", "Bay ", "Dal", 1, "Onion", 150, "g"), ("3", "Bay", "Dal", 1, "Onion", 250, "g"),
            ("3", "Bay", "Rice", 0, "Onion", 9, "g"), ("4", "Bay", "Rice", 1, "Salt", 9, "pinch"), ("2", "Hill", "Rice", 1, None, 1, "g")]
    usage = table(spark, "order_no string, outlet string, item_name string, item_qty decimal(18,4), raw_material string, "
                         "rm_qty decimal(18,4), unit string",
                  [(a, b, c, Decimal(d), e, Decimal(f), g) for a, b, c, d, e, f, g in rows])
    units = table(spark, UNITS, [("Onion", "kg", 1000), ("Onion", "g", 1)])
    # Portions take 100, 100, 150 and 250 g: the lower middle one is 100 g.
    assert sorted((r["outlet"], r["portions"], r["per_portion"], r["usual"], r["ratio"])
                  for r in recipe_differences(usage, units).collect()) == [("Bay", 2, 200, 100, 2), ("Hill", 3, 100, 100, 1)]
    # Four orders: Dal in three, Rice in three, both in two.
    assert [tuple(r) for r in dishes_ordered_together(usage).collect()] == [("Dal", "Rice", 2, 3, 3, 2 * 4 / 9)]


def raw(spark, columns, position, rows):
    """Raw feed rows from dicts; cells that are not given are null."""
    schema = ", ".join([*(f"{c} string" for c in columns), "source_file string", f"{position} int", "file_modified timestamp_ntz"])
    names = [*columns, "source_file", position, "file_modified"]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def exports(spark):
    """Two order workbooks and one usage workbook; the later order workbook sorts first by name."""
    def orders(file, at, *rows):
        place = {"source_file": file, "file_modified": at}
        return [{**place, "sheet_row": 2, "client_order_id": "Brand (Hill)"}] + [
            {**place, "sheet_row": 6 + i, "order_no": no, "client_order_id": client, "sub_order_type": kind,
             "created": "2022-08-01 10:00:00", "status": "Success"} for i, (no, client, kind) in enumerate(rows)]

    feed = raw(spark, L.RAW_ORDER_COLUMNS, "sheet_row",
               orders("b", day(1), ("1", "x1", "Zomato"), ("2", "x2", "Swiggy")) + orders("a", day(5), ("1", "x1", "Swiggy")))
    place = {"source_file": "u", "file_modified": day(1), "order_date": "2022-08-01", "raw_material": "Onion", "unit": "kg"}
    used = raw(spark, L.RAW_CONSUMPTION_COLUMNS, "sheet_row", [
        {**place, "sheet_row": 2, "order_type": "Brand (Hill)", "raw_material": None}, {**place, "sheet_row": 6, "order_no": "1", "rm_qty": "3"},
        {**place, "sheet_row": 7, "order_no": "2", "rm_qty": "4"}, {**place, "sheet_row": 8, "order_no": "2 Cancelled", "rm_qty": "x"}])
    paid = raw(spark, L.RAW_DELIVERY_COLUMNS, "row_no", [
        {"source_file": "d", "row_no": 2, "file_modified": day(6), "order_id": "x2", "payment_mode": "cash"}])
    return feed, used, paid


def test_corrections_after_the_accounting_export(spark):
    found = composite_item_corrections(*exports(spark), day(2)).collect()
    prefix = "010822 Food item - "
    # Order 1 moved from Zomato to Swiggy; order 2 turned out to be paid in cash.
    assert sorted((r["composite_item_name"], r["issued_quantity"], r["current_quantity"], r["change"]) for r in found) == [
        (prefix + "Swiggy_cash", 0, 4, 4), (prefix + "Swiggy_online", 4, 3, -1), (prefix + "Zomato_online", 3, 0, -3)]
    assert composite_item_corrections(*exports(spark), day(7)).count() == 0


def test_corrections_with_missing_ids_and_repeated_deliveries(spark):
    orders, used, _ = exports(spark)
    late = {"source_file": "late", "sheet_row": 6, "file_modified": day(6)}
    orders = orders.unionByName(raw(spark, L.RAW_ORDER_COLUMNS, "sheet_row", [
        {**late, "order_no": "3", "created": "2022-08-01 10:00:00"}, {**late, "client_order_id": "x2", "created": "2022-08-01 10:00:00"}]))
    used = used.unionByName(raw(spark, L.RAW_CONSUMPTION_COLUMNS, "sheet_row", [
        {**late, "order_no": "3", "rm_qty": "5"}, {**late, "rm_qty": "9"}]))
    paid = raw(spark, L.RAW_DELIVERY_COLUMNS, "row_no", [
        {"source_file": "d", "row_no": 2, "file_modified": at, "order_id": order_id, "payment_mode": "cash"}
        for at, order_id in [(day(1), "x2"), (day(2), "x2"), (day(6), "x2"), (day(1), None), (day(6), None)]])
    prefix = "010822 Food item - "
    # Order 2 counts once for each of its delivery rows; order 3 has no platform id and so no delivery.
    assert sorted((r["composite_item_name"], r["issued_quantity"], r["current_quantity"])
                  for r in composite_item_corrections(orders, used, paid, day(5)).collect()) == [
        (prefix + "Autiler_online", 0, 5), (prefix + "Swiggy_cash", 8, 12)]
    assert composite_item_corrections(orders, used.limit(0), paid, day(5)).count() == 0


def test_daily_load_takes_each_file_once(spark, scratch_dir, monkeypatch):
    orders, used, _ = exports(spark)
    outlets = spark.createDataFrame([(1, "Hill")], "outlet_id int, outlet_name string")
    store = os.path.join(scratch_dir, "store")

    def load(**feeds):
        return rows_of(tuple(r) for r in DL.load_new_files(feeds, outlets, store).collect())

    first = orders.where("source_file = 'b'")
    assert load(orders=first, consumption=used) == [("consumption", "u", 3, 2), ("orders", "b", 2, 2)]
    assert DL.rows_set_aside(spark, store, "consumption").select("sheet_row", "failed_columns").collect() == [(8, ["rm_qty"])]
    before = ST.published(spark, store)
    assert load(orders=first, consumption=used) == [("consumption", "u", 3, 2), ("orders", "b", 2, 2)]
    assert ST.published(spark, store) == before

    with monkeypatch.context() as stop:
        stop.setattr(ST, "publish", lambda *_: 1 / 0)
        try:
            load(orders=orders)
        except ZeroDivisionError:
            pass
    assert ST.published(spark, store) == before
    # File 'a' sorts before 'b', so order 1 now comes from it.
    assert load(orders=orders) == [("consumption", "u", 3, 2), ("orders", "a", 1, 1), ("orders", "b", 2, 1)]
    assert sorted((r["order_no"], r["channel"]) for r in DL.loaded_table(spark, store, "orders").collect()) == [
        ("1", "Swiggy"), ("2", "Swiggy")]
    total = DL.load_summaries(spark, store).where("feed = 'orders' AND level = 'total'").orderBy("load")
    assert [r["row_count"] for r in total.collect()] == [2, 1]


def test_daily_load_over_runs_equals_the_loads(spark, sf_dir, scratch_dir):
    outlets, store = TB.read_table(spark, sf_dir, TB.OUTLET_DIRECTORY), os.path.join(scratch_dir, "store")
    packing = TB.read_table(spark, sf_dir, TB.PACKING_FEED)
    for part in (1, 0):
        DL.load_new_files({"packing": packing.where(F.crc32("source_file") % 2 == part)}, outlets, store)
    assert rows_of(tuple(r) for r in DL.loaded_table(spark, store, "packing").collect()) == rows_of(
        tuple(r) for r in L.clean_packing(packing, outlets).collect())


def test_files_are_taken_back(spark, scratch_dir):
    orders, used, _ = exports(spark)
    outlets = spark.createDataFrame([(1, "Hill")], "outlet_id int, outlet_name string")
    store = os.path.join(scratch_dir, "store")
    feeds = {"orders": orders, "consumption": used}

    def state():
        return [rows_of(tuple(r) for r in df.collect()) for df in (
            DL.loaded_table(spark, store, "orders"), DL.loaded_table(spark, store, "consumption"), DL.load_new_files(feeds, outlets, store))]

    def take_back(*names):
        files = spark.createDataFrame([(n,) for n in names], "source_file string")
        return sorted(tuple(r) for r in DL.take_back_files(files, store).collect())

    DL.load_new_files(feeds, outlets, store)
    everything = state()
    before = ST.published(spark, store)
    assert take_back("never loaded") == [] and ST.published(spark, store) == before
    # Order 1 of file 'a' hid that of file 'b'.
    assert take_back("a", "u") == [("consumption", "u", 6, "removed"), ("consumption", "u", 7, "removed"),
                                   ("orders", "a", 6, "removed"), ("orders", "b", 6, "restored")]
    assert take_back("a") == []
    assert DL.loaded_table(spark, store, "consumption").count() == 0
    assert rows_of(tuple(r) for r in DL.loaded_table(spark, store, "orders").collect()) == rows_of(
        tuple(r) for r in L.clean_order_summary(orders.where("source_file = 'b'")).collect())
    assert rows_of(tuple(r) for r in DL.load_new_files({"orders": orders.where("source_file = 'b'")}, outlets, store).collect()) == [
        ("orders", "b", 2, 2)]
    DL.load_new_files(feeds, outlets, store)
    assert state() == everything


def test_order_journey(spark):
    orders = table(spark, "order_no string, client_order_id string, outlet string, channel string, order_date date, status string, "
                          "created timestamp_ntz", [(n, c, "Hill", "Zomato", day(1).date(), "Success", day(1, 10)) for n, c in
                                                    (("1", "x"), ("2", "x"), ("3", None), (None, None))])
    packing = table(spark, "order_id string, accepted_time timestamp_ntz, mark_ready_time timestamp_ntz",
                    [("1", day(1, 10), day(1, 10, 20)), ("3", day(1, 11), day(1, 10)), (None, day(1), day(2))])
    rides = table(spark, "order_id string, status string, dispatched_at timestamp_ntz, delivered_at timestamp_ntz",
                  [("x", "Delay", day(1, 10, 40), day(2, 10, 50))])
    assert sorted((r["order_no"] or "", r["delivery_status"], r["kitchen_s"], r["handover_s"], r["ride_s"], r["total_s"],
                   r["slowest_stage"]) for r in order_journey(orders, packing, rides).collect()) == [
        ("", None, None, None, None, None, None), ("1", "Delay", 1200, 1200, 87000, 89400, "ride"),
        ("2", "Delay", None, None, 87000, 89400, None), ("3", None, -3600, None, None, None, None)]
    soon = rides.withColumn("delivered_at", F.expr("dispatched_at + interval 20 minutes"))
    assert order_journey(orders, packing, soon).where("order_no = '1'").first()["slowest_stage"] == "kitchen"


def test_platform_settlement(spark):
    orders = table(spark, "order_no string, client_order_id string, order_type string, status string, order_date date, grand_total string", [
        ("1", "x", "Delivery", "Success", day(2).date(), "10.50"), ("2", "x", "Pick Up", "Success", day(1).date(), "2"),
        ("3", "x", "Delivery", "Cancelled", day(1).date(), "99"), ("4", "y", "Delivery", "Success", day(3).date(), "oops"),
        ("5", "z", "Pick Up", "Success", day(3).date(), "7"), (None, "w", "Delivery", "Success", day(3).date(), "7")])
    rides = table(spark, "order_id string, platform string, created_at timestamp_ntz, cancelled_at timestamp_ntz, total decimal(18,4)", [
        ("x", "P", day(5), None, Decimal("12.5")), ("v", "P", None, day(5), Decimal(8))])
    assert sorted((r["id"], r["platform"], r["day"] and r["day"].day, r["billed"], r["charged"], r["difference"], r["outcome"])
                  for r in platform_settlement(orders, rides).collect()) == [
        ("v", "P", None, 0, 0, 0, "no order"), ("x", "P", 5, Decimal("12.5"), Decimal("12.5"), 0, "agrees"),
        ("y", None, 3, 0, 0, 0, "no delivery")]


def test_order_outages(spark):
    # Two orders at noon and one at one o'clock every day, but none on the last day but one.
    times = [day(n, h) for n in range(1, 31) if n != 29 for h in (12, 12, 13)]
    orders = table(spark, "outlet string, channel string, created timestamp_ntz",
                   [("Hill ", "Zomato", t) for t in times] + [("Hill", "Zomato", None), ("Bay", "Swiggy", day(30, 14))])
    # The same span held three orders in each of the four weeks before, but in the last of them only from the 1st on.
    assert [tuple(r) for r in order_outages(orders, least=3).collect()] == [("Hill", "Zomato", day(28, 13), day(30, 12), 3.0)]
    assert order_outages(orders, least=3.1).count() == 0


def test_sales_journal(spark):
    orders = table(spark, "outlet string, order_date date, status string, my_amount decimal(18,4), total_discount decimal(18,4), "
                          "delivery_charge decimal(18,4), container_charge decimal(18,4), total_tax string, round_off string, "
                          "grand_total string, payment_type string", [
        ("Hill ", day(1).date(), "Success", Decimal(100), Decimal(10), None, Decimal(5), "4.75", "0.25", "100", " Cash "),
        ("Hill", day(1).date(), "Success", Decimal(20), None, None, None, "", "-0.4", "20", ""),
        ("Hill", day(1).date(), "Cancelled", Decimal(50), None, None, None, None, None, "50", "Card")])
    assert {r["account"]: r["amount"] for r in sales_journal_daily(orders).collect()} == {
        "Sales": 120, "Discount": -10, "Delivery charge": 0, "Container charge": 5, "GST": Decimal("4.75"),
        "Rounding": Decimal("-0.15"), "Paid Cash": -100, "Paid unknown": -20, "Difference": Decimal("0.4")}


def test_portions_left(spark):
    units = table(spark, UNITS, [("Onion", "kg", 1000), ("Onion", "g", 1), ("Egg", "pcs", 1), ("Rice", "g", 1)])
    usage = table(spark, "outlet string, item_name string, item_qty decimal(18,4), raw_material string, rm_qty decimal(18,4), unit string",
                  [(o, d, Decimal(n), m, Decimal(q), u) for o, d, n, m, q, u in (
                      ("Hill", "Dal", 2, "Onion", 200, "g"), ("Bay", "Dal", 1, "Egg", 2, "pcs"), ("Bay", "Dal", 1, "Salt", 1, "pinch"),
                      ("Hill ", "Rice", 1, "Rice", 50, "g"), ("Hill", "Tea", 1, None, 1, "g"))])
    stock = table(spark, "outlet string, snapshot_time timestamp_ntz, raw_material string, unit string, existing_stock decimal(18,4)",
                  [(o, t, m, u, Decimal(q)) for o, t, m, u, q in (
                      ("Hill", day(1), "Onion", "kg", 99), ("Hill", day(2), "Onion", "kg", 1), ("Hill", day(2), "Onion", "g", 50),
                      ("Hill", day(2), "Egg", "pcs", 5), ("Hill", day(2), "Rice", "g", -5), ("0", day(2), "Egg", "pcs", 5))])
    # 1050 g of onions give 10.5 portions, five eggs 2.5; nothing tells how much salt is left.
    assert sorted((r["outlet"], r["item_name"], r["portions"], r["limited_by"], r["unjudged"])
                  for r in dish_portions_left(stock, usage, units).collect()) == [
        ("Hill", "Dal", 2.5, "Egg", 1), ("Hill", "Rice", 0.0, "Rice", 0), ("Hill", "Tea", None, None, 0)]
