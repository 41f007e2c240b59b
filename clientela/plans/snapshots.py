"""Repurchase forecasts from past orders only.

Every month start is a snapshot: what was known of each customer then, and whether they
ordered in the following 30 days.  Each order is first reduced to its effect on the few
snapshots around it, summed per customer and snapshot before the shuffle; running totals
per customer then go over months, not orders.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import format_percent
from ..operators import evaluation as ev
from ..operators import models as mdl
from ..operators.joins import attach_stats
from ..operators.ranking import global_positions
from ..session import reliable_checkpoint
from ..sources import write_table
from . import orders as order_jobs

FEATURES = ["total_orders", "total_spent", "avg_order_value", "recency_days", "orders_90d"]
OUTCOME_DAYS, RECENT_DAYS = 30, 90
MODEL_NAME = "repurchase_forecast"


def _effects(current: DataFrame) -> DataFrame:
    """Per customer and month start: the orders of the month before, recent orders, and whether an order follows."""
    placed = order_jobs.real_orders(current).where(F.col("order_date").isNotNull()).select(
        "customer_id", "order_date", "order_amount",
        # Month starts from the one before the order's month to the last within 90 days after it.
        F.explode(F.transform(F.sequence(F.lit(-1), F.lit(4)), lambda i: F.struct(
            i.alias("ahead"), F.add_months(F.trunc("order_date", "month"), i).alias("snapshot")
        ))).alias("at"),
    ).select("customer_id", "order_date", "order_amount", "at.*")
    day = F.col("snapshot").cast("timestamp_ntz")
    new = F.col("ahead") == 1
    recent = (day > F.col("order_date")) & (day <= F.col("order_date") + F.make_dt_interval(F.lit(RECENT_DAYS)))
    follows = (day <= F.col("order_date")) & (F.col("order_date") < day + F.make_dt_interval(F.lit(OUTCOME_DAYS)))
    return placed.where(new | recent | follows).groupBy("customer_id", "snapshot").agg(
        F.count_if(new).alias("n"), F.sum(F.when(new, F.col("order_amount"))).alias("spent"),
        F.count(F.when(new, F.col("order_amount"))).alias("amounts"), F.max(F.when(new, F.col("order_date"))).alias("latest"),
        F.count_if(recent).alias("orders_90d"), F.max(follows.cast("int")).alias("reordered"),
    )


def repurchase_snapshots(current: DataFrame) -> DataFrame:
    """One row per month start and customer with an order before it; later orders only decide ``reordered``.

    Month starts whose 30 following days the orders do not cover yet are left out.
    """
    effects = reliable_checkpoint(_effects(current))
    ends = effects.agg(F.max("latest").alias("_end"))
    months = Window.partitionBy("customer_id").orderBy("snapshot")
    known = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.to_date(F.col("_end") - F.make_dt_interval(F.lit(OUTCOME_DAYS)))
    running = attach_stats(effects, ends).select(
        "customer_id", "snapshot", "orders_90d", "reordered", until.alias("until"),
        F.sum("n").over(known).alias("total_orders"), F.coalesce(F.sum("spent").over(known), F.lit(0.0)).alias("total_spent"),
        F.sum("amounts").over(known).alias("amounts"), F.max("latest").over(known).alias("latest"),
        F.lead("snapshot").over(months).alias("next"),
    )
    # Months in which nothing changed repeat the totals.
    last = F.coalesce(F.add_months("next", -1), F.greatest("snapshot", "until"))
    every = running.where("total_orders > 0").withColumn("day", F.explode(F.sequence("snapshot", last, F.expr("INTERVAL 1 MONTH"))))
    changed = F.col("day") == F.col("snapshot")
    return every.where("day <= until").select(
        F.col("day").alias("snapshot"), "customer_id", "total_orders", "total_spent",
        F.when(F.col("amounts") > 0, F.col("total_spent") / F.col("amounts")).alias("avg_order_value"),
        F.timestamp_diff("DAY", F.col("latest"), F.col("day").cast("timestamp_ntz")).alias("recency_days"),
        F.when(changed, F.col("orders_90d")).otherwise(0).alias("orders_90d"),
        F.when(changed, F.col("reordered")).otherwise(0).alias("reordered"),
    )


def train_forecast(snapshots: DataFrame, model_path: str, num_trees: int = 300, max_depth: int = 8, seed: int = 42) -> DataFrame:
    """Train on snapshots whose outcomes end before the latest one, save the model, and return its metrics on the latest.

    The scored rows of the latest snapshot are written beside the model (``<model_path>-scored``).
    """
    data = snapshots.fillna(0, FEATURES).withColumn("label", F.col("reordered").cast("double"))
    data = reliable_checkpoint(attach_stats(data, snapshots.agg(F.max("snapshot").alias("_last"))))
    test = data.where(F.col("snapshot") == F.col("_last")).drop("_last")
    train = data.where(F.col("snapshot") <= F.date_sub("_last", OUTCOME_DAYS)).drop("_last")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=num_trees, maxDepth=max_depth,
        # Stored node ids would double the memory of a row; the fitted trees are the same without them.
        featureSubsetStrategy="sqrt", seed=seed, maxMemoryInMB=1024, cacheNodeIds=False,
    )
    model = mdl.fit_balanced_forest(train, FEATURES, forest)
    scored = model.transform(test).select(
        "snapshot", "customer_id", "label", F.col("prediction").cast("int").alias("prediction"), mdl.positive_probability().alias("propensity")
    )
    scored.write.mode("overwrite").parquet(f"{model_path}-scored")
    mdl.save_model(model, model_path)  # last, so a saved model always has its scored rows
    scored = scored.sparkSession.read.parquet(f"{model_path}-scored")
    counts = scored.agg(F.avg("label").alias("base_rate"), F.count(F.lit(1)).alias("test_rows"))
    one = ev.combine_rows(
        ev.binary_metrics(scored, "label", "prediction"), ev.roc_auc(scored, "label", "propensity"),
        ev.top_decile_rate(scored, "label", "propensity", "customer_id"), counts, train.agg(F.count(F.lit(1)).alias("train_rows")),
    )
    return ev.metrics_long(
        one, ["auc", "accuracy", "precision", "recall", "f1", "top_decile_rate", "base_rate", "train_rows", "test_rows"]
    )


def latest_snapshot(current: DataFrame) -> DataFrame:
    """What is known of every customer with an order at the first midnight after the latest order."""
    placed = reliable_checkpoint(
        order_jobs.real_orders(current).where(F.col("order_date").isNotNull()).select("customer_id", "order_date", "order_amount")
    )
    day = placed.agg((F.date_trunc("day", F.max("order_date")).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")).alias("day"))
    recent = F.col("order_date") >= F.col("day") - F.make_dt_interval(F.lit(RECENT_DAYS))
    return attach_stats(placed, day).groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("total_orders"), F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("total_spent"),
        F.avg("order_amount").alias("avg_order_value"), F.max("order_date").alias("latest"), F.count_if(recent).alias("orders_90d"),
    ).select(
        "customer_id", "total_orders", "total_spent", "avg_order_value",
        F.timestamp_diff("DAY", F.col("latest"), F.col("day")).alias("recency_days"), "orders_90d",
    )


def rank_next_buyers(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """All ``customers`` by the probability that they order in the next 30 days, ties to the smaller id."""
    known = [F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in FEATURES]
    shown = F.struct(*FEATURES).alias("shown")  # missing values are 0 for the model only
    scored = model.transform(customers.select("customer_id", shown, *known))
    ranked = global_positions(
        scored.select("customer_id", "shown", mdl.positive_probability().alias("probability")), [F.desc("probability"), "customer_id"]
    )
    return ranked.select("position", "customer_id", "shown.*", "probability")


def campaign_gains(scored: DataFrame) -> DataFrame:
    """Customers, buyers and lift of every tenth of the scored customers, the most promising first.

    ``scored`` has customer_id, propensity and label.  Rates without a divisor are NULL.
    """
    ranked = global_positions(scored.select("customer_id", "propensity", "label"), [F.desc("propensity"), "customer_id"])
    n = ranked.agg(F.count(F.lit(1)).alias("n"))
    decile = F.expr("(10 * position + n - 1) div n").cast("int")  # exact: tenth d ends at position floor(d * n / 10)
    counts = attach_stats(ranked, n).groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("label").cast("bigint")).alias("buyers")
    )
    tenths = scored.sparkSession.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    every = tenths.join(counts, "decile", "left").fillna(0, ["customers", "buyers"])
    # The windows run over ten rows.
    whole = Window.partitionBy().orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.try_divide("buyers", "customers")
    share = F.try_divide(F.sum("buyers").over(whole), F.sum("customers").over(whole))
    return every.select(
        "decile", "customers", "buyers", rate.alias("buyer_rate"), format_percent(rate, 2).alias("buyer_rate_text"),
        F.try_divide(rate, share).alias("lift"),
        F.try_divide(F.sum("buyers").over(so_far), F.sum("buyers").over(whole)).alias("buyers_reached"),
    )


# ---------------------------------------------------------------- jobs on landed tables

def run_repurchase_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase_snapshots(order_jobs.load_current_orders(spark, folder))


def run_train_repurchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return train_forecast(run_repurchase_snapshots(spark, folder), mdl.model_path(spark, MODEL_NAME, folder))


def trained_forecast_path(spark: SparkSession, folder: str) -> str:
    """Path of the forecast model for ``folder``, training it first if it is not saved yet."""
    path = mdl.model_path(spark, MODEL_NAME, folder)
    if not mdl.model_exists(spark, path):
        train_forecast(run_repurchase_snapshots(spark, folder), path)
    return path


def run_rank_next_buyers(spark: SparkSession, folder: str) -> DataFrame:
    model = mdl.load_model(trained_forecast_path(spark, folder))
    return rank_next_buyers(model, latest_snapshot(order_jobs.load_current_orders(spark, folder)))


def write_next_buyers(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the ranked customers, replacing the previous ranking."""
    write_table(run_rank_next_buyers(spark, folder), out_path)


def run_campaign_gains(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_gains(spark.read.parquet(f"{trained_forecast_path(spark, folder)}-scored"))
