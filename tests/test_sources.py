"""Round trips through the file sources and the batch load: CSV folders (by header name, with
reordered headers, and by position), report workbooks, and the load's table commit."""

from __future__ import annotations

import csv
import os
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from outletlens.plans import batch_load as BL
from outletlens.plans import loads as L
from outletlens.sources.csv_folder import read_csv_folder
from outletlens.sources.tables import read_table
from outletlens.sources.workbook import read_workbook_folder, workbook_rows
from tests.conftest import rows_of


def _write_csv(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_csv_headers_align_by_name(spark, scratch_dir):
    _write_csv(os.path.join(scratch_dir, "a.csv"), ["k", "v"], [("1", "x"), ("2", "y")])
    _write_csv(os.path.join(scratch_dir, "b.csv"), ["v", "k"], [("z", "3")])
    _write_csv(os.path.join(scratch_dir, "c.csv"), ["k"], [("4",)])
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as fh:
        fh.write("not an export")
    got = read_csv_folder(spark, scratch_dir, ["k", "v"])
    rows = sorted((r["k"], r["v"], os.path.basename(r["source_file"]), r["row_no"])
                  for r in got.collect())
    assert rows == [("1", "x", "a.csv", 2), ("2", "y", "a.csv", 3), ("3", "z", "b.csv", 2),
                    ("4", None, "c.csv", 2)]


def test_csv_headers_with_line_breaks_or_of_any_length(spark, scratch_dir):
    _write_csv(os.path.join(scratch_dir, "a.csv"), ["Order\nNo", 'the "v"'], [("1", "x")])
    _write_csv(os.path.join(scratch_dir, "b.csv"), ["n" * 70_000, "the v", "order no"], [("-", "y", "2")])
    with open(os.path.join(scratch_dir, "c.csv"), "w") as fh:
        fh.write("\ufefforder no,the v")
    got = read_csv_folder(spark, scratch_dir, ["order_no", "the_v"])
    assert sorted((r["order_no"], r["the_v"], r["row_no"]) for r in got.collect()) == [("1", "x", 2), ("2", "y", 2)]


def test_csv_by_position_and_empty_folder(spark, scratch_dir):
    _write_csv(os.path.join(scratch_dir, "stock_21305-x.csv"), ["Raw Material", "Existing Stock"],
               [("Onion", "5"), ("Salt", "-")])
    got = read_csv_folder(spark, scratch_dir, ["raw_material", "existing_stock"], by_name=False)
    assert sorted((r[0], r[1], r["row_no"]) for r in got.collect()) == \
        [("Onion", "5", 2), ("Salt", "-", 3)]
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    assert read_csv_folder(spark, empty, ["k"]).count() == 0


def _export_feed_as_csv(spark, sf_dir, feed, columns, folder, files=4, reverse_one=True):
    raw = read_table(spark, sf_dir, feed)
    names = sorted(r[0] for r in raw.select("source_file").distinct().limit(files).collect())
    picked = raw.where(F.col("source_file").isin(names)).orderBy("source_file", "row_no").collect()
    for i, name in enumerate(names):
        cols = list(reversed(columns)) if (reverse_one and i == 1) else columns
        rows = [[r[c] for c in cols] for r in picked if r["source_file"] == name]
        _write_csv(os.path.join(folder, f"{i:02d}_{os.path.basename(name)}"), cols, rows)
    return raw.where(F.col("source_file").isin(names))


def test_delivery_load_from_csv_folder_round_trip(spark, sf_dir, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    os.makedirs(exports)
    original = _export_feed_as_csv(spark, sf_dir, "delivery_export", L.RAW_DELIVERY_COLUMNS,
                                   exports)
    table = os.path.join(scratch_dir, "table")
    result = BL.run_load(spark, "delivery", exports, table, os.path.join(scratch_dir, "copy"),
                         load_id="t1")
    loaded = spark.read.parquet(table).drop("load_id", "source_file")
    expected = L.clean_delivery(original).drop("source_file")
    assert rows_of(tuple(r) for r in loaded.collect()) == rows_of(tuple(r) for r in expected.collect())
    assert result.rows == original.count()
    total = [r for r in result.summary.collect() if r["level"] == "total"][0]
    assert total["row_count"] == result.rows
    # Loading the same folder again under the same load id replaces, never duplicates.
    BL.run_load(spark, "delivery", exports, table, load_id="t1")
    assert spark.read.parquet(table).count() == result.rows
    assert spark.read.csv(os.path.join(scratch_dir, "copy"), header=True).count() == result.rows


def test_empty_folder_loads_nothing(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "none")
    os.makedirs(empty)
    result = BL.run_load(spark, "delivery", empty, os.path.join(scratch_dir, "t"))
    assert result.rows == 0 and not os.path.exists(os.path.join(scratch_dir, "t"))


def _col_letter(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, rows_by_sheet_row, date_cells=()):
    """A minimal workbook: one sheet, inline strings, optional date-styled serial cells."""
    sheet_rows = []
    for r, cells in sorted(rows_by_sheet_row.items()):
        out = []
        for i, v in enumerate(cells):
            ref = f"{_col_letter(i)}{r}"
            if v is None:
                continue
            if (r, i) in date_cells:
                out.append(f'<c r="{ref}" s="1"><v>{v}</v></c>')
            elif isinstance(v, (int, float)):
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(out)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>'
                   '<sheet name="Report" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_workbook_cells(tmp_path):
    path = tmp_path / "w.xlsx"
    write_xlsx(path, {1: ["Order No.", "Qty", "When"], 6: ["000123", 4.0, 44778.5],
                      7: [None, 2.5, None]}, date_cells={(6, 2)})
    rows = workbook_rows(path.read_bytes())
    assert rows == [(1, ["Order No.", "Qty", "When"]), (6, ["000123", "4", "2022-08-05 12:00:00"]),
                    (7, [None, "2.5"])]


def test_order_workbooks_round_trip(spark, sf_dir, scratch_dir):
    raw = read_table(spark, sf_dir, "order_export")
    names = sorted(r[0] for r in raw.select("source_file").distinct().limit(3).collect())
    picked = raw.where(F.col("source_file").isin(names)).collect()
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    for i, name in enumerate(names):
        rows = {1: ["Order No."] + [c for c in L.RAW_ORDER_COLUMNS[1:]]}
        for r in picked:
            if r["source_file"] == name:
                rows[r["sheet_row"]] = [r[c] for c in L.RAW_ORDER_COLUMNS]
        write_xlsx(os.path.join(folder, f"book{i}.xlsx"), rows)
    got = L.clean_order_summary(read_workbook_folder(spark, folder, L.RAW_ORDER_COLUMNS))
    expected = L.clean_order_summary(raw.where(F.col("source_file").isin(names)))
    assert got.count() > 0
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in expected.collect())


def test_csv_stream_ingest_matches_batch_load(spark, sf_dir, scratch_dir):
    from outletlens.sources.file_streams import csv_file_stream
    from outletlens.streaming import ingest as I

    exports = os.path.join(scratch_dir, "drop")
    os.makedirs(exports)
    original = _export_feed_as_csv(spark, sf_dir, "delivery_export", L.RAW_DELIVERY_COLUMNS,
                                   exports)
    table = os.path.join(scratch_dir, "table")
    stream = csv_file_stream(spark, exports, L.RAW_DELIVERY_COLUMNS)
    I.ingest_append(stream, L.clean_delivery, table, os.path.join(scratch_dir, "cp"))
    loaded = spark.read.parquet(table).drop("batch_id", "source_file")
    expected = L.clean_delivery(original).drop("source_file")
    assert rows_of(tuple(r) for r in loaded.collect()) == rows_of(tuple(r) for r in expected.collect())


def test_workbook_stream_rows(spark, sf_dir, scratch_dir):
    from outletlens.sources.file_streams import workbook_file_stream
    from outletlens.streaming import ingest as I

    raw = read_table(spark, sf_dir, "consumption_export")
    name = sorted(r[0] for r in raw.select("source_file").distinct().limit(1).collect())[0]
    picked = raw.where(F.col("source_file") == name)
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    rows = {1: list(L.RAW_CONSUMPTION_COLUMNS)}
    for r in picked.collect():
        rows[r["sheet_row"]] = [r[c] for c in L.RAW_CONSUMPTION_COLUMNS]
    write_xlsx(os.path.join(folder, "usage.xlsx"), rows)
    table = os.path.join(scratch_dir, "table")
    I.ingest_append(workbook_file_stream(spark, folder, L.RAW_CONSUMPTION_COLUMNS),
                    L.clean_consumption, table, os.path.join(scratch_dir, "cp"))
    got = spark.read.parquet(table).drop("batch_id", "source_file")
    expected = L.clean_consumption(picked).drop("source_file")
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in expected.collect())


def test_stock_load_reads_outlet_from_file_name(spark, sf_dir, scratch_dir):
    exports = os.path.join(scratch_dir, "stock_close")
    os.makedirs(exports)
    raw = read_table(spark, sf_dir, "stock_export")
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:3]
    picked = raw.where(F.col("source_file").isin(names)).orderBy("source_file", "row_no").collect()
    for name in names:
        rows = [[r[c] for c in L.RAW_STOCK_COLUMNS] for r in picked if r["source_file"] == name]
        _write_csv(os.path.join(exports, os.path.basename(name)),
                   ["Raw Material", "Existing Stock", "Unit", "Current Stock", "Comments"], rows)
    outlets = read_table(spark, sf_dir, "outlet_directory")
    table = os.path.join(scratch_dir, "stock")
    result = BL.run_load(spark, "stock", exports, table, outlets=outlets, load_id="s1")
    got = spark.read.parquet(table).drop("load_id", "source_file", "snapshot_time")
    expected = L.clean_stock(raw.where(F.col("source_file").isin(names)), outlets) \
        .drop("source_file", "snapshot_time")
    assert result.rows == expected.count() > 0
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in expected.collect())
    assert not os.path.exists(os.path.join(scratch_dir, "copy"))


def test_order_load_from_workbooks_sets_aside_bad_cells(spark, scratch_dir):
    # A made-up workbook: one good order, one with an unreadable amount and creation time.
    folder = os.path.join(scratch_dir, "orders")
    os.makedirs(folder)
    header = list(L.RAW_ORDER_COLUMNS)
    banner = ["Order Wise Report", "Brand ( Powai )"]
    good = ["000000001", "C1", "Delivery", "Zomato Delivery", "A", "", "", "addr", "", "", "",
            "10.50", "0.00", "0.00", "0.00", "", "", "", "Online", "", "Success",
            "2022-08-05 10:11:12", "S1"]
    bad = list(good)
    bad[0], bad[11], bad[21] = "000000002", "ten", "05/08/2022 10:11"
    write_xlsx(os.path.join(folder, "Orders_Powai.xlsx"),
               {1: header, 2: banner, 3: ["From", "2022-08-05"], 4: ["To", "2022-08-05"],
                6: good, 7: bad})
    table = os.path.join(scratch_dir, "orders_table")
    result = BL.run_load(spark, "order_summary", folder, table, load_id="o1")
    rows = {r["order_no"]: r for r in spark.read.parquet(table).collect()}
    assert result.rows == 2 and result.quarantined == 1
    assert rows["000000001"]["outlet"] == "Powai " and float(rows["000000001"]["my_amount"]) == 10.5
    assert rows["000000001"]["created"].isoformat() == "2022-08-05T10:11:00"
    assert rows["000000002"]["my_amount"] is None and rows["000000002"]["created"] is None
    bad_rows = spark.read.parquet(table + "_quarantine").collect()
    assert sorted(bad_rows[0]["failed_columns"]) == ["created", "my_amount"]


def test_row_numbers_hold_across_file_splits(spark, scratch_dir):
    rows = [(str(i), f"v{i}") for i in range(20000)]
    _write_csv(os.path.join(scratch_dir, "big.csv"), ["k", "v"], rows)
    _write_csv(os.path.join(scratch_dir, "small.csv"), ["v", "k"], [("w", "x")])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        got = read_csv_folder(spark, scratch_dir, ["k", "v"], multi_line=False)
        seen = {(r["k"], r["v"], os.path.basename(r["source_file"]), r["row_no"])
                for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {(k, v, "big.csv", i + 2) for i, (k, v) in enumerate(rows)}
    expected.add(("x", "w", "small.csv", 2))
    assert seen == expected


def test_file_names_with_spaces_and_plus_signs(spark, scratch_dir):
    # File names made up for the test: a space and a plus sign must survive the round trip.
    _write_csv(os.path.join(scratch_dir, "a b.csv"), ["k", "v"], [("1", "multi\nline"), ("2", "x")])
    _write_csv(os.path.join(scratch_dir, "c+d.csv"), ["v", "k"], [("y", "3")])
    got = sorted((os.path.basename(r["source_file"]), r["row_no"], r["k"], r["v"])
                 for r in read_csv_folder(spark, scratch_dir, ["k", "v"]).collect())
    assert got == [("a b.csv", 2, "1", "multi\nline"), ("a b.csv", 3, "2", "x"),
                   ("c+d.csv", 2, "3", "y")]


def test_workbook_shared_strings_and_booleans(tmp_path):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    path = tmp_path / "shared.xlsx"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="/xl/worksheets/first.xml" Type="ws"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}><si><t>Brand (Powai)</t></si><si><r><t>Rich </t></r><r><t>text</t></r></si></sst>')
        z.writestr("xl/worksheets/first.xml",
                   f'<worksheet {ns}><sheetData>'
                   '<row r="2"><c r="B2" t="s"><v>0</v></c></row>'
                   '<row r="6"><c r="A6" t="s"><v>1</v></c><c r="C6" t="b"><v>1</v></c>'
                   '<c r="D6" t="str"><v>=x</v></c><c r="E6"><v>1.5E3</v></c></row>'
                   '</sheetData></worksheet>')
    assert workbook_rows(path.read_bytes()) == [
        (2, [None, "Brand (Powai)"]),
        (6, ["Rich text", None, "TRUE", "=x", "1.5E3"])]


def test_export_headers_become_column_names():
    from outletlens.sources.csv_folder import snake_case

    headers = ["Order id", "Distance(m)", "Started preapring at", "Delivery Agent", "Order ID",
               "Restaurant ID", "Mark Ready Time", " Store name "]
    assert [snake_case(h) for h in headers] == [
        "order_id", "distance_m", "started_preapring_at", "delivery_agent", "order_id",
        "restaurant_id", "mark_ready_time", "store_name"]
    assert all(c in L.RAW_DELIVERY_COLUMNS + L.RAW_PACKING_COLUMNS
               for c in (snake_case(h) for h in headers))
