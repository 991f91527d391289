"""Plan checks: no Python in the row path, filters reach the scan, hot keys are reduced
before the shuffle."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from outletlens import jobs
from outletlens.plans import loads as L
from outletlens.sources.tables import read_table

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
MODEL_JOBS = {"delivery_delay_model"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_JOBS = sorted(n for n, f in vars(jobs).items()
                    if inspect.isfunction(f) and f.__module__ == jobs.__name__
                    and not n.startswith("_") and n not in MODEL_JOBS)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_the_row_path(spark, sf_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_workbook_filters_reach_the_scan(spark, sf_dir):
    text = plan_text(L.clean_consumption(read_table(spark, sf_dir, "consumption_export")))
    assert "GreaterThanOrEqual(sheet_row,6)" in text
    assert "IsNotNull(order_no)" in text


def test_first_row_rule_limits_before_the_shuffle(spark, sf_dir):
    text = plan_text(L.clean_order_summary(read_table(spark, sf_dir, "order_export")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_cleaning_is_compiled(spark, sf_dir):
    # The static plan (adaptive execution off) marks whole-stage-compiled operators with '*'.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            L.clean_delivery(read_table(spark, sf_dir, "delivery_export")).explain()
        project = [ln for ln in out.getvalue().splitlines() if "Project" in ln][0]
        assert "*(" in project
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_projection_is_pruned(spark, sf_dir):
    text = plan_text(jobs.delivery_punctuality_daily(spark, sf_dir))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "customer_name" not in read_schema and "cancel_reason" not in read_schema


@pytest.mark.parametrize("name", ["composite_item_backfill", "composite_item_corrections"])
def test_usage_rows_are_shuffled_for_one_join_only(spark, sf_dir, name):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(jobs, name)(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput.*", text, re.MULTILINE)
    assert len(shuffles) >= 4 and sum("rm_qty#" in s for s in shuffles) == 1


def test_kitchen_peaks_read_and_shuffle_the_orders_once(spark, sf_dir):
    text = plan_text(jobs.kitchen_peak_load_daily(spark, sf_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.MULTILINE)) == 2  # the feed and the outlets
    # The first-row rule, the changes by kitchen and day, and one row per day.
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.MULTILINE)) == 3
