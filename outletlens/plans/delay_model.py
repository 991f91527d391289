"""A late-delivery model: will this delivery miss its slot?

Logistic regression (Spark MLlib, trained on the executors) on what is known when the order is
placed: the outlet, the hour of creation, the delivery platform, the distance, the order's
value, and how often the outlet, the platform and the rider were late on earlier days.  Outlet,
hour and platform are one-hot encoded (their effects are not linear); missing distances and
values have a flag.  The label is the status the delivery load derives from the slot end
('Delay' or 'Deliver on time').

Rows are split by time: deliveries created before the ``train_fraction`` quantile of
creation times train the model and the later ones measure it, so the held-out score is an
honest estimate for tomorrow's orders.  Every delivery row gets a probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens.functions import timeparts as TP
from outletlens.operators.lookup import left_join_spreading_nulls
from outletlens.session import shared_folder

CATEGORIES = ["outlet", "hour", "platform"]
HISTORIES = ["outlet", "platform", "delivery_agent"]
AMOUNTS = ["distance_km", "order_value"]
# Earlier deliveries that the general share of late ones counts for.
PRIOR_DELIVERIES = 20
PRIOR_SHARE = 0.5


def _name(column: str) -> Column:
    """A trimmed name; the encoder takes no empty ones, so missing names are 'unknown'."""
    return F.coalesce(F.nullif(F.trim(column), F.lit("")), F.lit("unknown")).alias(column)


def delay_features(delivery: DataFrame, orders: DataFrame) -> DataFrame:
    """Model inputs and label of each delivery row; an order is found by its platform id."""
    values = orders.where("client_order_id IS NOT NULL").groupBy("client_order_id").agg(
        (F.max("my_amount").cast("double") / 100).alias("order_value"))
    rows = left_join_spreading_nulls(delivery, values, "order_id", "client_order_id", ["order_value"]).select(
        "source_file", "row_no", "order_id", "status", F.to_date("created_at").alias("day"),
        F.to_date("delivered_at").alias("done"), "delivery_agent",
        _name("outlet"),
        F.coalesce(F.hour("created_at"), F.lit(-1)).cast("string").alias("hour"),
        (F.col("distance_m").cast("double") / 1000).alias("distance_km"), "order_value",
        _name("platform"),
        F.when(F.col("status") == "Delay", 1.0)
         .when(F.col("status") == "Deliver on time", 0.0).alias("label"),
        TP.gap_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "created_at").alias("created_s"))
    for amount in AMOUNTS:
        rows = rows.withColumn(f"no_{amount}", F.col(amount).isNull().cast("double")) \
                   .withColumn(amount, F.coalesce(amount, F.lit(0.0)))
    for key in HISTORIES:
        rows = _with_late_share(rows, key)
    return rows


def _with_late_share(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with the share of late deliveries of their ``key`` that ended before their day.

    Deliveries are summed per key and day first.  Few earlier deliveries draw the share towards
    ``PRIOR_SHARE``; rows without a key or day have exactly that.
    """
    ended = rows.where("label IS NOT NULL AND done IS NOT NULL").groupBy(key, F.col("done").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("late"))
    asked = rows.select(key, "day", F.lit(0).alias("n"), F.lit(0.0).alias("late")).distinct()
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = ended.unionByName(asked).where(F.col(key).isNotNull() & F.col("day").isNotNull()).groupBy(key, "day").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late"))
    n, late = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n", "late"))
    share = (late + PRIOR_SHARE * PRIOR_DELIVERIES) / (n + PRIOR_DELIVERIES)
    return rows.join(days.select(key, "day", share.alias(f"{key}_late")), [key, "day"], "left").fillna(
        PRIOR_SHARE, [f"{key}_late"])


def _pipeline(reg_param: float) -> Pipeline:
    indexed, encoded = [f"{c}_idx" for c in CATEGORIES], [f"{c}_vec" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *AMOUNTS, *(f"no_{a}" for a in AMOUNTS), *(f"{h}_late" for h in HISTORIES)],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg_param)])


def delivery_delay_model(delivery: DataFrame, orders: DataFrame, train_fraction: float = 0.8,
                         reg_param: float = 0.01) -> DataFrame:
    """Late probability and prediction for every delivery row, with its train/test split."""
    # Training passes over the rows many times: they read this narrow copy.
    shared_folder(delivery.sparkSession)
    rows = delay_features(delivery, orders).checkpoint()
    labelled = F.col("label").isNotNull() & F.col("created_s").isNotNull()
    cutoff = rows.where(labelled).select(F.percentile_approx("created_s", train_fraction, 10_000)).first()[0]
    split = F.when(~labelled, "unlabelled").when(F.col("created_s") < F.lit(cutoff), "train").otherwise("test")
    rows = rows.withColumn("split", split)
    model = _pipeline(reg_param).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    p_late = vector_to_array("probability")[1]
    return scored.select(
        "source_file", "row_no", "order_id", "outlet", F.col("hour").cast("int").alias("hour"),
        "distance_km", "platform", "status", "split", p_late.alias("late_probability"),
        (p_late >= 0.5).alias("predicted_late"))


def held_out_scores(predictions: DataFrame) -> DataFrame:
    """How well the model does on held-out rows: its accuracy, that of always guessing the
    majority class, and ``ranking``, the chance that a late delivery has a higher probability
    than one on time (0.5 is guessing).  Probabilities count to four places.
    """
    late = F.col("status") == "Delay"
    groups = predictions.where(F.col("split") == "test").groupBy(F.round("late_probability", 4).alias("p")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"),
        F.count_if(late == F.col("predicted_late")).alias("right"))
    on_time = F.col("rows") - F.col("late")
    below = F.sum(on_time).over(Window.orderBy("p")) - on_time / 2
    rows, all_late = F.sum("rows"), F.sum("late")
    return groups.withColumn("won", F.col("late") * below).agg(
        rows.alias("rows"), (F.sum("right") / rows).alias("accuracy"),
        (F.greatest(all_late, rows - all_late) / rows).alias("majority_accuracy"),
        F.try_divide(F.sum("won"), all_late * (rows - all_late)).alias("ranking"))
