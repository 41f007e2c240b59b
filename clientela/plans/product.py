"""The whole customer product, from raw exports to scored customers and reports.

Each stage writes its table under ``out_root/<stage>`` and is skipped when a
completed output (``_SUCCESS``) is already there, so a stopped run resumes at
the first unfinished stage.  Later stages read the written tables, which
also cuts the lineage between stages.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import models as mdl
from ..session import checkpoint_dir, input_state
from ..sources import read_export, write_table
from . import customers as cust
from . import orders as order_jobs
from . import repurchase as rep

WORK_DIR_CONF = "clientela.work.dir"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def stage(spark: SparkSession, out_root: str, name: str, build) -> DataFrame:
    """Read stage ``name`` if it completed before, otherwise build and write it first."""
    path = f"{out_root.rstrip('/')}/{name}"
    if not _exists(spark, f"{path}/_SUCCESS"):
        write_table(build(), path)
    return spark.read.parquet(path)


def customer_product(spark: SparkSession, folder: str, out_root: str, num_trees: int = 300, top_n: int = 10) -> DataFrame:
    """Run every stage and return the scored, ranked customers with their segment."""
    def raw_orders():
        return read_export(spark, folder, "raw_orders")

    stage(spark, out_root, "clean_orders", lambda: order_jobs.clean_order_feed(raw_orders()))
    current = stage(spark, out_root, "current_orders", lambda: order_jobs.current_orders(raw_orders()))
    customers = stage(spark, out_root, "customers",
                      lambda: cust.clean_customer_records(read_export(spark, folder, "customer_records")))
    sheet = stage(spark, out_root, "enrichment_sheet",
                  lambda: cust.load_enrichment_sheet(read_export(spark, folder, "customer_sheet")))
    training = stage(spark, out_root, "training_set", lambda: cust.customer_training_set(customers, current, sheet))
    features = stage(spark, out_root, "features", lambda: cust.customer_features(training))
    model_path = f"{out_root.rstrip('/')}/model"
    # The metrics are written after the model, so a run stopped in between trains again.
    stage(spark, out_root, "model_metrics", lambda: rep.train_repurchase(features, model_path, num_trees=num_trees))
    model = mdl.load_model(model_path)
    scored = stage(spark, out_root, "scored", lambda: rep.score_propensity(model, features))
    stage(spark, out_root, "segment_counts", lambda: cust.segment_counts(features))
    stage(spark, out_root, "order_kpis", lambda: order_jobs.order_kpis(current))
    monthly = stage(spark, out_root, "monthly_revenue", lambda: order_jobs.monthly_revenue(current))
    stage(spark, out_root, "sales_trend_alert", lambda: order_jobs.sales_trend_alert(monthly))
    stage(spark, out_root, "top_customers", lambda: rep.top_customers(rep.score(model, features), top_n))
    stage(spark, out_root, "high_propensity_decile", lambda: rep.high_propensity_decile(scored))
    seg = features.select("customer_id", "loyalty_segment", "total_orders").dropDuplicates(["customer_id"])
    return scored.join(seg, "customer_id", "left")


def work_root(spark: SparkSession, folder: str) -> str:
    """Output folder of the product run for the files now in ``folder``: in ``clientela.work.dir`` or the checkpoint folder.

    When data lands, the next run gets a folder of its own instead of the old results.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/clientela-work"
    return f"{base.rstrip('/')}/product-{hashlib.md5(f"{folder}|{input_state(spark, folder)}".encode('utf-8')).hexdigest()[:12]}"


def run_customer_scoring_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    return customer_product(spark, folder, work_root(spark, folder)).select(
        "customer_id", "prediction", "propensity", "rank", "loyalty_segment", "total_orders"
    )
