"""Property tests: the duration arithmetic against a plain-Python statement of the rules,
buckets monotonic in minutes, summaries that add up, results independent of partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outletlens.functions import timeparts as TP
from outletlens.operators.dedup import keep_first
from outletlens.operators.summary import load_summary

BASE = dt.datetime(2022, 8, 5, 12, 0, 0)


def clock(x: int) -> float:
    """HH.MM of a non-negative gap: hours of the day part plus whole minutes / 100."""
    x %= 86400
    return (x // 3600 * 100 + x % 3600 // 60) / 100


def signed(d: int) -> float:
    v = clock(abs(d))
    return -v if d < 0 and v else v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-3 * 86400, max_value=3 * 86400), min_size=1, max_size=60))
def test_durations_follow_the_rules(spark, gaps):
    rows = [(d, BASE, BASE + dt.timedelta(seconds=d)) for d in gaps]
    df = spark.createDataFrame(rows, "d int, a timestamp_ntz, b timestamp_ntz")
    out = df.select("d", TP.slot_to_delivery("a", "b").alias("s"),
                    TP.dispatch_to_delivery("a", "b").alias("r"),
                    TP.slot_to_dispatch("a", "b").alias("p"),
                    TP.packing_duration("a", "b").alias("k")).collect()
    for row in out:
        d = row["d"]
        assert row["s"] == signed(d)
        assert row["r"] == (clock(d) if 0 <= d < 86400 else None)
        assert row["p"] == (signed(d) if d < 86400 else None)
        assert row["k"] == clock(d % 86400)


def test_buckets_are_monotonic_in_minutes(spark):
    df = spark.range(0, 4 * 3600, 30).select(F.col("id").alias("s"))
    labels = TP.DURATION_BUCKET_LABELS
    got = [labels.index(r[0]) for r in
           df.orderBy("s").select(TP.duration_bucket(F.col("s"))).collect()]
    assert got == sorted(got) and got[0] == 0 and got[-1] == len(labels) - 1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", " C", None]),
                          st.one_of(st.none(), st.dates(dt.date(2022, 1, 1), dt.date(2022, 1, 9)))),
                min_size=1, max_size=40))
def test_summary_levels_add_up(spark, rows):
    df = spark.createDataFrame(rows, "outlet string, d date")
    got = load_summary(df, "d", "outlet").collect()
    total = [r["row_count"] for r in got if r["level"] == "total"]
    assert total == [len(rows)]
    assert sum(r["row_count"] for r in got if r["level"] == "date") == len(rows)
    assert sum(r["row_count"] for r in got if r["level"] == "outlet") == len(rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.integers(0, 3),
                          st.integers(1, 50)), min_size=1, max_size=40, unique_by=lambda t: t[1:]),
       st.integers(1, 7))
def test_first_row_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, f int, r int")

    def key(t):
        return tuple(str(v) for v in t)

    one = sorted((tuple(x) for x in keep_first(df.coalesce(1), ["k"], ["f", "r"]).collect()), key=key)
    many = sorted((tuple(x) for x in keep_first(df.repartition(parts), ["k"], ["f", "r"]).collect()),
                  key=key)
    expected = {}
    for k, f, r in sorted(rows, key=lambda t: (t[1], t[2])):
        expected.setdefault(k, (k, f, r))
    assert one == many == sorted(expected.values(), key=key)


@settings(max_examples=4, deadline=None)
@given(st.permutations(["k", "v", "w"]), st.permutations(["w", "k"]),
       st.lists(st.tuples(st.integers(0, 99), st.sampled_from(["", "a,b", 'q"t', "x"])),
                min_size=1, max_size=8))
def test_csv_columns_bind_by_each_files_header(spark, first_cols, second_cols, values):
    import csv
    import os
    import tempfile

    from outletlens.sources.csv_folder import read_csv_folder

    folder = tempfile.mkdtemp(prefix="outletlens-csv-")
    expected = set()
    for name, cols in (("a.csv", first_cols), ("b.csv", second_cols)):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(cols)
            for i, (n, text) in enumerate(values):
                record = {"k": str(n), "v": text, "w": f"{name}{i}"}
                w.writerow([record[c] for c in cols])
                expected.add((str(n), (text or None) if "v" in cols else None, f"{name}{i}",
                              name, i + 2))
    got = {(r["k"], r["v"], r["w"], os.path.basename(r["source_file"]), r["row_no"])
           for r in read_csv_folder(spark, folder, ["k", "v", "w"]).collect()}
    assert got == expected
