"""Estimating queries against exact answers: quantile ranks, distinct counts, the demand
forecast against a brute-force computation and the delay model on held-out rows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from outletlens.plans import delay_model as DM
from outletlens.plans import forecast as FC
from outletlens.plans import kitchen_metrics as K
from outletlens.plans import sales_metrics as S
from outletlens.plans.feeds import Feeds
from outletlens.functions import timeparts as TP
from outletlens.sources.tables import read_table


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    lo = sum(v < estimate for v in values)
    hi = sum(v <= estimate for v in values)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_packing_quantiles_within_one_percent_of_rank(spark, sf_dir):
    f = Feeds(spark, sf_dir)
    got = K.approx_packing_time_quantiles(f.packing).collect()
    exact = (f.packing.select("outlet", TP.gap_seconds("accepted_time", "mark_ready_time").alias("d"))
             .toPandas())
    assert got
    for r in got:
        values = exact.loc[exact.outlet == r["outlet"], "d"].tolist()
        assert r["orders"] == len(values)
        assert _rank_ok(values, r["p50_s"], 0.5) and _rank_ok(values, r["p90_s"], 0.9)


def test_ride_quantiles_within_one_percent_of_rank(spark, sf_dir):
    f = Feeds(spark, sf_dir)
    got = K.approx_ride_time_quantiles(f.delivery).collect()
    ride = TP.gap_seconds("dispatched_at", "delivered_at")
    exact = (f.delivery.select(F.trim("outlet").alias("outlet"),
                               TP.month_start("created_at").alias("m"), ride.alias("r"))
             .where("r >= 0 and r < 86400").toPandas())
    for r in got:
        values = exact.loc[(exact.outlet == r["outlet"]) & (exact.m == r["month_start"]), "r"].tolist()
        assert r["n"] == len(values)
        assert _rank_ok(values, r["p50_s"], 0.5) and _rank_ok(values, r["p90_s"], 0.9)


def test_distinct_customers_close_to_exact(spark, sf_dir):
    orders = S.orders_with_phone(read_table(spark, sf_dir, "order_export"))
    got = S.approx_distinct_customers(orders).toPandas()
    exact = (orders.select("outlet", TP.month_start("order_date").alias("month_start"),
                           F.nullif(F.trim("customer_phone"), F.lit("")).alias("p"))
             .groupBy("outlet", "month_start").agg(F.count_distinct("p").alias("exact")).toPandas())
    merged = got.merge(exact, on=["outlet", "month_start"], how="outer")
    assert len(merged) == len(got) == len(exact)
    rel = (merged.customers - merged.exact) / merged.exact.clip(lower=1)
    # The sketch promises a 2% relative standard deviation: check the root mean square.
    assert float((rel ** 2).mean() ** 0.5) <= 0.02


def test_forecast_matches_brute_force(spark):
    # Small usage and order history made up for the test.
    end = dt.date(2023, 3, 31)
    rng = random.Random(7)
    usage, orders = [], []
    for back in range(40):
        day = end - dt.timedelta(days=back)
        for outlet in ("North", " South "):
            for n in range(rng.randint(0, 3)):
                orders.append((f"{outlet}", day, f"{outlet}{day}{n}"))
                usage.append((outlet, day, "Onion", "kg", round(rng.uniform(0.1, 2), 3)))
        usage.append(("West", day, "Salt", "g", 5.0))
    cons = spark.createDataFrame(usage, "outlet string, order_date date, raw_material string, "
                                        "unit string, rm_qty double") \
        .withColumn("rm_qty", F.col("rm_qty").cast("decimal(18,4)"))
    ords = spark.createDataFrame(orders, "outlet string, order_date date, order_no string")
    got = FC.material_demand_forecast(cons, ords, horizon_days=7, weeks=[4]).toPandas()

    u = pd.DataFrame(usage, columns=["outlet", "order_date", "raw_material", "unit", "rm_qty"])
    o = pd.DataFrame(orders, columns=["outlet", "order_date", "order_no"])
    u["outlet"], o["outlet"] = u.outlet.str.strip(), o.outlet.str.strip()
    start = end - dt.timedelta(days=27)
    uw = u[(u.order_date >= start) & (u.order_date <= end)]
    ow = o[(o.order_date >= start) & (o.order_date <= end)]
    expected = {}
    for (outlet, mat, unit), g in uw.groupby(["outlet", "raw_material", "unit"]):
        n_orders = (ow.outlet == outlet).sum()
        for k in range(1, 8):
            day = end + dt.timedelta(days=k)
            same_wd = ow[(ow.outlet == outlet)
                         & (pd.to_datetime(ow.order_date).dt.weekday == day.weekday())]
            exp_orders = len(same_wd) / 4
            qty = g.rm_qty.sum() / n_orders * exp_orders if n_orders else g.rm_qty.sum() / 28
            expected[(outlet, mat, unit, day)] = qty
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert abs(r.forecast_rm_qty - expected[(r.outlet, r.raw_material, r.unit,
                                                 r.forecast_date)]) < 1e-9


def test_delay_model_beats_majority_on_held_out_rows(spark):
    # Deliveries made up for the test: long rides from one outlet run late.
    rng = random.Random(3)
    rows = []
    start = dt.datetime(2022, 1, 1, 9, 0)
    for i in range(3000):
        outlet = rng.choice(["A", "B", "C"])
        dist = rng.uniform(200, 9000)
        late = (dist > 5000 and outlet != "C") or rng.random() < 0.05
        rows.append((f"f{i // 100}.csv", i, str(i), outlet, start + dt.timedelta(minutes=37 * i),
                     dist, rng.choice(["P1", "P2"]), "Delay" if late else "Deliver on time",
                     start + dt.timedelta(minutes=37 * i + 40), rng.choice(["Rider 1", None])))
    # Odd rows: missing distance, platform, outlet, creation time and status.
    rows += [("odd.csv", 0, "x0", " ", start, None, None, "Delay", start, ""),
             ("odd.csv", 1, "x1", "A", None, 100.0, None, "Delay", None, None),
             ("odd.csv", 2, "x2", None, start, None, "P1", None, start, None),
             ("odd.csv", 3, "x3", "Z", start, 50.0, "P9", "Deliver on time", start, "Rider 2")]
    df = spark.createDataFrame(rows, "source_file string, row_no int, order_id string, "
                                     "outlet string, created_at timestamp_ntz, distance_m double, "
                                     "platform string, status string, delivered_at timestamp_ntz, "
                                     "delivery_agent string") \
        .withColumn("distance_m", F.col("distance_m").cast("decimal(18,4)"))
    orders = spark.createDataFrame([("1", 250.0), ("1", 300.0), (None, 9.0)], "client_order_id string, my_amount double")
    predictions = DM.delivery_delay_model(df, orders)
    assert predictions.count() == len(rows)
    scores = DM.held_out_scores(predictions).first()
    assert scores["rows"] > 400
    assert scores["accuracy"] > scores["majority_accuracy"] + 0.1
    assert scores["ranking"] > 0.8


def test_late_share_knows_earlier_days_only(spark):
    # Deliveries made up for the test: the second ends a day after it was placed.
    rows = [("A", 1, 1, 1.0), ("A", 1, 2, 1.0), ("A", 2, 2, 0.0), ("A", 3, 3, None), (None, 3, 3, 1.0)]
    df = spark.createDataFrame([(k, dt.date(2022, 1, d), dt.date(2022, 1, e), late) for k, d, e, late in rows],
                               "outlet string, day date, done date, label double")
    got = [(r["day"].day, round(r["outlet_late"], 6)) for r in DM._with_late_share(df, "outlet").collect()]
    assert sorted(got) == [(1, 0.5), (1, 0.5), (2, round(11 / 21, 6)), (3, 0.5), (3, round(12 / 23, 6))]


def test_history_length_follows_changes_and_averages_chance(spark):
    # Weekly usage made up for the test: one outlet's doubled ten weeks ago, the other's alternates.
    rows = [("Changed", "Onion", "kg", week, 20.0 if week < 10 else 10.0) for week in range(24)]
    rows += [("Steady", "Onion", "kg", week, 10.0 * (week % 2)) for week in range(24)]
    usage = spark.createDataFrame(rows, "outlet string, raw_material string, unit string, week int, rm_qty double")
    assert {r["outlet"]: r["weeks"] for r in FC.history_lengths(usage, [1, 16], 8).collect()} == {"Changed": 1, "Steady": 16}
