"""The five loads agree with their SQL statements on the sample tables and the odd-rows tables."""

from __future__ import annotations

import pytest

from outletlens.plans import loads as L
from outletlens.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    ("delivery", lambda s, f: L.clean_delivery(read_table(s, f, "delivery_export")), L.CLEAN_DELIVERY_SQL),
    ("packing", lambda s, f: L.clean_packing(read_table(s, f, "packing_export"),
                                             read_table(s, f, "outlet_directory")), L.CLEAN_PACKING_SQL),
    ("orders", lambda s, f: L.clean_order_summary(read_table(s, f, "order_export")),
     L.CLEAN_ORDER_SUMMARY_SQL),
    ("consumption", lambda s, f: L.clean_consumption(read_table(s, f, "consumption_export")),
     L.CLEAN_CONSUMPTION_SQL),
    ("stock", lambda s, f: L.clean_stock(read_table(s, f, "stock_export"),
                                         read_table(s, f, "outlet_directory")), L.CLEAN_STOCK_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sample", "odd"])
def test_load_matches_sql(spark, sf_dir, odd_dir, name, build, sql, which):
    folder = sf_dir if which == "sample" else odd_dir
    assert_same_rows(build(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_orders_of_one_day_equal_the_filtered_table(spark, sf_dir, odd_dir, which):
    import datetime as dt
    from pyspark.sql import functions as F
    from tests.conftest import rows_of

    folder = sf_dir if which == "sample" else odd_dir
    raw = read_table(spark, folder, "order_export")
    full = L.clean_order_summary(raw)
    for day in (dt.date(2022, 8, 5), dt.date(2023, 1, 2), dt.date(2023, 6, 30)):
        got = L.clean_orders_of_day(raw, day)
        expected = full.where(F.col("order_date") == F.lit(day))
        assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in expected.collect())
