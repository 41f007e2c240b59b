"""Model workloads: invariants on planted signals and the landed tables."""

from __future__ import annotations

import math
import random

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from clientela.operators import models as mdl
from clientela.plans import customers, repurchase


def planted_features(spark, n=600, seed=4):
    """Customer-feature-like rows whose label follows the recency column (made up for the test)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rec = rnd.randint(0, 200)
        rows.append((f"c{i:04d}", rec, rnd.randint(0, 20), rnd.random() * 100, int(rec <= 30), int(rec > 90),
                     "loyal", "WHATSAPP"))
    return spark.createDataFrame(
        rows, "customer_id string, recency_days bigint, frequency bigint, monetary_value double, is_active int, "
              "is_inactive int, loyalty_segment string, top_channel string")


def test_repurchase_train_save_score(spark, scratch_dir):
    feats = planted_features(spark)
    path = f"{scratch_dir}/repurchase"
    metrics = {r.metric: r.value for r in repurchase.train_repurchase(feats, path, num_trees=20).collect()}
    def half_up(x):
        return math.floor(x + 0.5)

    assert metrics["test_rows"] == half_up(0.25 * feats.where("is_active = 1").count()) + half_up(
        0.25 * feats.where("is_active = 0").count())
    assert metrics["auc"] > 0.9 and all(0 <= metrics[k] <= 1 for k in ["auc", "accuracy", "precision", "recall", "f1"])
    model = mdl.load_model(path)
    assert mdl.feature_names(model) == ["recency_days", "frequency", "monetary_value"]
    scored = repurchase.score_propensity(model, feats)
    rows = scored.collect()
    assert len(rows) == feats.count() and all(0 <= r.propensity <= 1 for r in rows)
    again = {r.customer_id: r.propensity for r in repurchase.score_propensity(mdl.load_model(path), feats).collect()}
    assert all(again[r.customer_id] == r.propensity for r in rows)
    by_p = sorted(rows, key=lambda r: -r.propensity)
    assert all(a.rank <= b.rank for a, b in zip(by_p, by_p[1:]))
    top = repurchase.high_propensity_decile(scored).collect()
    assert len(top) == len(rows) // 10
    kept = min(r.propensity for r in top)
    dropped = {r.customer_id for r in rows} - {r.customer_id for r in top}
    assert all(r.propensity <= kept for r in rows if r.customer_id in dropped)


def test_missing_label_raises(spark):
    feats = planted_features(spark, 20).drop("is_active")
    try:
        repurchase.repurchase_feature_matrix(feats)
    except ValueError:
        return
    raise AssertionError("expected a missing-label error")


def test_feature_matrix_columns(spark, data_root):
    feats = customers.load_features(spark, f"{data_root}/sf0.001")
    m = repurchase.repurchase_feature_matrix(feats)
    first = m.first()
    assert "customer_id" not in first.feature_names and "is_active" not in first.feature_names
    assert "top_channel" not in first.feature_names and len(first.features) == len(first.feature_names)
    assert m.count() == feats.count()


def test_training_rows_lie_in_as_many_partitions_as_trees_need(spark):
    # Few rows in many partitions, many rows in few partitions, few rows in one.
    assert mdl.tree_partitions(50_000, 200, now=200, cores=12) == 12
    assert mdl.tree_partitions(50_000_000, 300, now=16, cores=12) > 200
    assert mdl.tree_partitions(500, 300, now=1, cores=12) == 1
    uneven = spark.range(1000).repartition(64, F.col("id") % 3)
    spread = mdl.spread_for_trees(uneven)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * min(sizes)
    assert sorted(r.id for r in spread.collect()) == list(range(1000))


def test_forest_on_counted_rows_is_the_forest_on_all_rows(spark, scratch_dir):
    rows = spark.range(6000).select(
        (F.col("id") % 7).alias("orders"), (F.col("id") % 5 * 2.5).alias("spent"),
        (F.col("id") * F.col("id") % 37 < F.col("id") % 35).cast("double").alias("label"), (F.col("id") % 2 + 1.0).alias("weight"),
    )
    columns = ["orders", "spent"]
    counted = mdl.counted_rows(rows, [*columns, "label"], "weight")
    equal = [r["count"] for r in rows.groupBy(*columns, "label").count().collect()]
    assert counted.count() == sum(min(n, mdl.COPIES) for n in equal) < rows.count() / 10
    assert counted.agg(F.sum("weight")).first()[0] == rows.agg(F.sum("weight")).first()[0]
    # Without drawn rows, both ways give the same tree.
    tree = RandomForestClassifier(
        labelCol="label", weightCol="weight", numTrees=1, maxDepth=12, featureSubsetStrategy="all", bootstrap=False, seed=1
    )
    found = []
    for counted_from in (1, 10_000):
        mdl.save_model(mdl.fit_balanced_forest(rows.drop("weight"), columns, tree, counted_from), f"{scratch_dir}/{counted_from}")
        model = mdl.load_model(f"{scratch_dir}/{counted_from}")
        assert mdl.feature_names(model) == columns
        scored = model.transform(rows.drop("weight").distinct()).select(*columns, "prediction").distinct()
        found.append(sorted(map(tuple, scored.collect())))
    assert found[0] == found[1] and len(found[0]) == 35 and {r[-1] for r in found[0]} == {0.0, 1.0}
