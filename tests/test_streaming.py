"""Incremental ingestion: files arriving over several runs, restarts from the checkpoint and
replayed batches give exactly the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from outletlens.operators.dedup import keep_last
from outletlens.plans import delivery_metrics as D
from outletlens.plans import loads as L
from outletlens.sources.tables import read_table
from outletlens.streaming import ingest as I
from outletlens.streaming import storage as ST
from tests.conftest import rows_of


def _split_feed(spark, sf_dir, feed, folder, parts):
    """Write the feed as ``parts`` files (whole export files stay together) into ``folder``."""
    raw = read_table(spark, sf_dir, feed)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    size = -(-len(files) // parts)
    chunks = [files[i:i + size] for i in range(0, len(files), size)]
    for i, chunk in enumerate(chunks):
        raw.where(F.col("source_file").isin(chunk)).coalesce(1) \
           .write.parquet(os.path.join(folder, f"part{i}"))
    return raw.schema, len(chunks)


def _move_in(src_root, dst, i):
    """Expose the i-th prepared file to the stream's source folder."""
    part = os.path.join(src_root, f"part{i}")
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.link(os.path.join(part, name), os.path.join(dst, f"part{i}-{name}"))


def _same(a, b):
    assert rows_of(tuple(r) for r in a.collect()) == rows_of(tuple(r) for r in b.collect())


@pytest.fixture()
def stream_dirs(scratch_dir):
    prepared = os.path.join(scratch_dir, "prepared")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    return prepared, incoming, scratch_dir


def test_append_ingest_over_restarts_equals_batch(spark, sf_dir, stream_dirs):
    prepared, incoming, run = stream_dirs
    schema, n = _split_feed(spark, sf_dir, "delivery_export", prepared, 3)
    table, cp = os.path.join(run, "table"), os.path.join(run, "cp")
    for i in range(n):
        _move_in(prepared, incoming, i)
        I.ingest_append(I.file_stream(spark, incoming, schema), L.clean_delivery, table, cp)
    # A restart with no new files writes nothing.
    I.ingest_append(I.file_stream(spark, incoming, schema), L.clean_delivery, table, cp)
    loaded = spark.read.parquet(table)
    assert loaded.select(ST.BATCH_COLUMN).distinct().count() == n
    _same(loaded.drop(ST.BATCH_COLUMN), L.clean_delivery(read_table(spark, sf_dir, "delivery_export")))


def test_first_row_rule_spans_batches(spark, sf_dir, stream_dirs):
    prepared, incoming, run = stream_dirs
    schema, n = _split_feed(spark, sf_dir, "packing_export", prepared, 3)
    outlets = read_table(spark, sf_dir, "outlet_directory")
    state, cp = os.path.join(run, "state"), os.path.join(run, "cp")
    for i in range(n):
        _move_in(prepared, incoming, i)
        I.ingest_first_per_key(I.file_stream(spark, incoming, schema),
                               lambda raw: L.packing_candidates(raw, outlets), ["order_id"],
                               ["source_file", "row_no"], state, cp)
    got = L.complete_packing(I.first_per_key(spark, state, ["order_id"], ["source_file", "row_no"]))
    _same(got, L.clean_packing(read_table(spark, sf_dir, "packing_export"), outlets))


def test_upsert_is_order_independent_and_idempotent(spark, sf_dir, stream_dirs):
    prepared, incoming, run = stream_dirs
    schema, n = _split_feed(spark, sf_dir, "order_export", prepared, 3)
    state, cp = os.path.join(run, "state"), os.path.join(run, "cp")
    order = ["file_modified", "source_file", "sheet_row"]
    for i in reversed(range(n)):
        _move_in(prepared, incoming, i)
        I.ingest_latest_per_key(I.file_stream(spark, incoming, schema), L.order_summary_parsed,
                                ["order_no"], order, state, cp)
    got = I.latest_per_key(spark, state, ["order_no"], order).select(*L.ORDER_COLUMNS)
    expected = keep_last(L.order_summary_parsed(read_table(spark, sf_dir, "order_export")),
                         ["order_no"], order).select(*L.ORDER_COLUMNS)
    _same(got, expected)
    # Replaying a batch into the stored table changes nothing.
    batch = keep_last(L.order_summary_parsed(spark.read.parquet(os.path.join(prepared, "part0"))),
                      ["order_no"], order)
    ST.merge_batch(batch, state, lambda d: keep_last(d, ["order_no"], order))
    _same(I.latest_per_key(spark, state, ["order_no"], order).select(*L.ORDER_COLUMNS), expected)


def test_running_counts_resume_from_checkpoint(spark, sf_dir, stream_dirs):
    prepared, incoming, run = stream_dirs
    schema, n = _split_feed(spark, sf_dir, "delivery_export", prepared, 2)
    result, cp = os.path.join(run, "result"), os.path.join(run, "cp")
    for i in range(n):
        _move_in(prepared, incoming, i)
        stream = L.clean_delivery(I.file_stream(spark, incoming, schema))
        I.stream_running_counts(D.delivery_punctuality_daily(stream), result, cp,
                                keys=["outlet", "day"])
    expected = D.delivery_punctuality_daily(L.clean_delivery(read_table(spark, sf_dir, "delivery_export")))
    _same(I.running_counts(spark, result, ["outlet", "day"]).select(*expected.columns), expected)


def test_current_stock_ignores_replayed_files(spark, sf_dir, stream_dirs):
    prepared, incoming, run = stream_dirs
    schema, n = _split_feed(spark, sf_dir, "stock_export", prepared, 2)
    outlets = read_table(spark, sf_dir, "outlet_directory")
    state, cp = os.path.join(run, "state"), os.path.join(run, "cp")
    for i in range(n):
        _move_in(prepared, incoming, i)
        I.ingest_current_stock(I.file_stream(spark, incoming, schema),
                               lambda raw: L.clean_stock(raw, outlets), state, cp)
    first = rows_of(tuple(r) for r in I.current_stock(spark, state).collect())
    # A second checkpoint sees every file again, as after a lost checkpoint: no double counts.
    I.ingest_current_stock(I.file_stream(spark, incoming, schema),
                           lambda raw: L.clean_stock(raw, outlets), state,
                           os.path.join(run, "cp2"))
    assert rows_of(tuple(r) for r in I.current_stock(spark, state).collect()) == first


def test_upsert_in_arrival_order_rewrites_displaced_rows(spark, sf_dir, stream_dirs):
    prepared, incoming, run = stream_dirs
    schema, n = _split_feed(spark, sf_dir, "delivery_export", prepared, 3)
    state, cp = os.path.join(run, "state"), os.path.join(run, "cp")
    order = ["file_modified", "source_file", "row_no"]

    def prepare(raw):
        return L.clean_delivery(raw, extra=("file_modified",))

    for i in range(n):
        _move_in(prepared, incoming, i)
        I.ingest_latest_per_key(I.file_stream(spark, incoming, schema), prepare, ["order_id"],
                                order, state, cp)
    got = I.latest_per_key(spark, state, ["order_id"], order)
    expected = keep_last(prepare(read_table(spark, sf_dir, "delivery_export")), ["order_id"], order)
    assert got.count() == expected.count()
    _same(got.select(*expected.columns), expected)


@pytest.mark.parametrize("stop_at", ["before writing", "before publishing", "after publishing"])
def test_stopped_merge_loses_and_repeats_nothing(spark, scratch_dir, monkeypatch, stop_at):
    """Files arrive in an order that displaces earlier first rows; every second attempt fails."""
    incoming, store, cp = (os.path.join(scratch_dir, d) for d in ("in", "store", "cp"))
    schema = "order_id string, day date, outlet string, source_file string, row_no int"
    files = {"b": [("1", "b1"), ("2", "b2")], "a": [("1", "a1"), ("3", "a2")], "c": [("2", "c1"), ("4", "c2")]}
    real = {"write_part": ST.write_part, "publish": ST.publish}
    failing = []

    def stopping(name, after):
        def step(*args):
            result = real[name](*args) if after or not failing else None
            if failing:
                failing.pop()
                raise RuntimeError("stopped for the test")
            return result
        return step

    monkeypatch.setattr(ST, "MOST_PARTS", 2)
    if stop_at == "before writing":
        monkeypatch.setattr(ST, "write_part", stopping("write_part", after=False))
    else:
        monkeypatch.setattr(ST, "publish", stopping("publish", after=stop_at == "after publishing"))

    reported = {}
    for name, orders in files.items():
        rows = [(order, None, outlet, name, i) for i, (order, outlet) in enumerate(orders)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(incoming)
        failing.append(True)
        for _ in range(2):
            try:
                I.ingest_first_per_key(
                    I.file_stream(spark, incoming, spark.createDataFrame([], schema).schema), lambda raw: raw,
                    ["order_id"], ["source_file", "row_no"], store, cp,
                    report=lambda found, _, name=name: reported.update({name: sorted(r["outlet"] for r in found.collect())}))
            except Exception as err:
                assert "stopped for the test" in str(err)
    kept = I.first_per_key(spark, store, ["order_id"], ["source_file", "row_no"])
    assert sorted(r["outlet"] for r in kept.collect()) == ["a1", "a2", "b2", "c2"]
    assert reported == {"b": ["b1", "b2"], "a": ["a1", "a2"], "c": ["c2"]}
