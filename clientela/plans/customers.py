"""Customer jobs: clean customers, the training set and the RFM feature table.

The training set has one row per customer record and enrichment-sheet row.
Features rank customers over the whole table (recency, frequency and monetary
quintiles), which :mod:`clientela.operators.ranking` does without gathering
rows in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import completed_years, elapsed_days, fixed_bins, format_phone_br, parse_birth_date
from ..operators.cleaning import normalize_headers, rename_columns
from ..operators.imputation import impute_mode
from ..operators.joins import attach_stats, left_join_suffixed
from ..operators.ranking import global_positions, quantile_bin_positions, quantile_bin_values, row_hash
from ..operators.versions import latest_per_key
from ..functions.dates import parse_iso_instant
from ..session import checkpoint_dir, reliable_checkpoint
from ..sources import read_export, write_table
from ..streaming import tables
from . import orders as order_jobs

SEGMENTS = ["churned", "neutral", "loyal", "vip"]
NO_ORDER_RECENCY = 9999
CUSTOMER_TABLE = "customers"

CUSTOMER_COLUMNS = [
    "customer_id", "name", "taxid", "gender", "externalcode", "phone", "email", "dateofbirth", "status",
    "enrichedby", "enrichedat", "createdat", "updatedat", "createdby", "updatedby",
]

FEATURE_COLUMNS = [
    "recency_days", "frequency", "monetary_value", "recency_score", "frequency_score", "monetary_score",
    "rfm_score", "top_channel", "is_active", "is_inactive", "engagement_score", "order_growth_est",
    "spending_index", "loyalty_segment",
]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalised headers with ``id`` renamed to ``customer_id``; values unchanged."""
    return rename_columns(normalize_headers(raw), {"id": "customer_id"})


def clean_customer_records(raw: DataFrame) -> DataFrame:
    """One current row per customer: the record with the latest ``updatedAt`` instant."""
    df = clean_customers(raw).withColumn("_updated", parse_iso_instant("updatedat"))
    payload = [c for c in df.columns if c not in ("customer_id", "_updated")]
    cur = latest_per_key(df, "customer_id", ["_updated"], payload)
    return cur.select(*[c for c in df.columns if c != "_updated"])


def load_enrichment_sheet(raw_sheet: DataFrame) -> DataFrame:
    """Enrichment rows with normalised headers and ``id`` renamed; ids kept exactly as typed."""
    return clean_customers(raw_sheet)


def customer_training_set(customers: DataFrame, current: DataFrame, sheet: DataFrame | None = None,
                          days: int = 30) -> DataFrame:
    """Customer record, enrichment columns, order metrics and the ``days``-day repurchase target.

    Metrics are aggregated per customer before the joins, so every join sees at
    most one metrics row per customer.
    """
    df = customers
    if sheet is not None and "customer_id" in sheet.columns:
        df = left_join_suffixed(df, sheet, "customer_id")
    # The per-customer metrics feed both the join and the window cutoff; they
    # are materialised once (one row per customer) so the orders are read once.
    metrics = reliable_checkpoint(order_jobs.customer_order_metrics(current))
    df = df.join(metrics, "customer_id", "left")
    cutoff = metrics.agg(
        (F.max("last_order_date") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("_cutoff")
    )
    flagged = attach_stats(df, cutoff)
    return flagged.withColumn(
        "target", F.coalesce(F.col("last_order_date") >= F.col("_cutoff"), F.lit(False)).cast("int")
    ).drop("_cutoff")


def rfm_base(training: DataFrame) -> DataFrame:
    """Add recency in whole days to the latest order of all rows (9999 without orders), frequency and monetary value."""
    ref = training.agg(F.max("last_order_date").alias("_ref"))
    return attach_stats(training, ref).withColumns({
        "recency_days": F.coalesce(elapsed_days("last_order_date", "_ref"), F.lit(NO_ORDER_RECENCY)).cast("bigint"),
        "frequency": F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint"),
        "monetary_value": F.coalesce(F.col("avg_order_value"), F.lit(0.0)).cast("double"),
    }).drop("_ref")


def rfm_scores(base: DataFrame, key: str = "customer_id", q: int = 5, invert_recency: bool = False) -> DataFrame:
    """Add recency, frequency and monetary quintile scores (0..4) and their sum ``rfm_score``.

    Recency bins on value quantiles; frequency and monetary bin on the position
    in the order (value, key, row hash), one order shared by both so that rows
    tied on value and key keep a consistent pair of scores.  Recency is not
    inverted in the sum unless ``invert_recency``.
    """
    uid = "_row_uid"
    df = base.withColumn(uid, row_hash(base))
    df = global_positions(df, [F.col("frequency"), F.col(key), F.col(uid)], out="_fpos")
    df = global_positions(df, [F.col("monetary_value"), F.col(key), F.col(uid)], out="_mpos")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    df = attach_stats(df, n)
    df = quantile_bin_values(df, "recency_days", "recency_score", q)
    df = df.withColumns({
        "frequency_score": quantile_bin_positions("_fpos", "_n", q),
        "monetary_score": quantile_bin_positions("_mpos", "_n", q),
    })
    rec = (F.lit(q - 1) - F.col("recency_score")) if invert_recency else F.col("recency_score")
    return df.withColumn(
        "rfm_score", (rec + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    ).drop("_fpos", "_mpos", "_n", uid)


def top_channel(df: DataFrame, channel: str = "channel") -> DataFrame:
    """One-row table ``top_channel``: the non-NULL channel held by most rows, ties to the smallest; ``'unknown'`` if none."""
    if channel not in df.columns:
        return df.sparkSession.range(1).select(F.lit("unknown").alias("top_channel"))
    return df.agg(F.coalesce(F.mode(F.col(channel), deterministic=True), F.lit("unknown")).alias("top_channel"))


def activity_flags(df: DataFrame) -> DataFrame:
    """``is_active`` = recency <= 30 days; ``is_inactive`` = recency > 90 days."""
    return df.withColumns({
        "is_active": (F.col("recency_days") <= 30).cast("int"),
        "is_inactive": (F.col("recency_days") > 90).cast("int"),
    })


def engagement_score(df: DataFrame) -> DataFrame:
    """``(5 - recency_score) + frequency_score + monetary_score`` as a double."""
    return df.withColumn(
        "engagement_score",
        ((F.lit(5) - F.col("recency_score")) + F.col("frequency_score") + F.col("monetary_score")).cast("double"),
    )


def growth_and_spending(df: DataFrame) -> DataFrame:
    """Order-growth estimate and spending index relative to the whole table."""
    stats = df.agg(F.max("total_orders").alias("_max_orders"), F.avg("avg_order_value").alias("_mean_aov"))
    j = attach_stats(df, stats)
    growth = F.when(
        F.col("_max_orders") != 0, F.try_divide(F.log1p(F.col("total_orders").cast("double")), F.col("_max_orders"))
    )
    spend = F.when(F.col("_mean_aov") != 0, F.try_divide(F.col("avg_order_value"), F.col("_mean_aov")))
    return j.withColumns({"order_growth_est": growth, "spending_index": spend}).drop("_max_orders", "_mean_aov")


# Segment boundaries on rfm_score: (-1, 4] churned, (4, 7] neutral, (7, 10] loyal, (10, 12] vip.
SEGMENT_EDGES = [-1, 4, 7, 10, 12]


def loyalty_segment(df: DataFrame) -> DataFrame:
    """Label rfm_score 0-4 churned, 5-7 neutral, 8-10 loyal, 11-12 vip."""
    return df.withColumn("loyalty_segment", fixed_bins("rfm_score", SEGMENT_EDGES, SEGMENTS))


def segment_counts(df: DataFrame) -> DataFrame:
    """Rows per loyalty segment, all four labels present (0 when empty)."""
    labels = df.sparkSession.createDataFrame([(s, i) for i, s in enumerate(SEGMENTS)], "loyalty_segment string, _o int")
    counts = df.groupBy("loyalty_segment").agg(F.count(F.lit(1)).alias("customers"))
    return labels.join(counts, "loyalty_segment", "left").select(
        "loyalty_segment", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "_o"
    ).orderBy("_o").drop("_o")


def customer_features(training: DataFrame, invert_recency: bool = False) -> DataFrame:
    """The full feature table: every training-set column followed by the RFM, activity, trend and segment features."""
    base = rfm_base(training)
    scored = rfm_scores(base, invert_recency=invert_recency)
    tc = top_channel(training)
    df = attach_stats(scored, tc)
    df = activity_flags(df)
    df = engagement_score(df)
    df = growth_and_spending(df)
    df = loyalty_segment(df)
    return df.select(*training.columns, *FEATURE_COLUMNS)


def formatted_phones(customers: DataFrame) -> DataFrame:
    """Every customer's phone in the Brazilian display form."""
    return customers.select("customer_id", "phone", format_phone_br("phone").alias("phone_display"))


def customer_ages(customers: DataFrame, current: DataFrame) -> DataFrame:
    """Age in completed years from the date of birth to the latest order date."""
    as_of = current.agg(F.max("order_date").alias("_as_of"))
    j = attach_stats(customers.select("customer_id", parse_birth_date("dateofbirth").alias("birth_date")), as_of)
    return j.select("customer_id", "birth_date", completed_years("birth_date", "_as_of").alias("age"))


def impute_gender(customers: DataFrame) -> DataFrame:
    """Fill NULL gender with the most frequent gender (exact text, ties to the smallest)."""
    df = customers.select("customer_id", "gender", F.col("gender").isNull().cast("int").alias("was_missing"))
    return impute_mode(df, ["gender"]).select("customer_id", "gender", "was_missing")


def merge_customer_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw customer records into a table of current records.

    Keeps, per customer, the record with the latest ``updatedAt`` instant; an
    older record arriving later never replaces a newer one, and merging the
    same batch twice changes nothing (rows equal in id and ``updatedAt`` are
    copies).
    """
    return merge_current_records(state, clean_customer_records(batch))


def merge_current_records(state: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Merge clean customer records, one per customer, into a table of such records."""
    if state is None:
        return fresh
    both = state.unionByName(fresh).withColumn("_updated", parse_iso_instant("updatedat"))
    payload = [c for c in fresh.columns if c != "customer_id"]
    return latest_per_key(both, "customer_id", ["_updated"], payload).select(*fresh.columns)


def merge_into_table(batch: DataFrame, root: str) -> DataFrame:
    """Merge a batch of raw customer records into the customer table stored under ``root``; returns the new table.

    Only the parts of the table that hold customers of the batch are written again.  They are
    complete before readers see them, so a stopped merge can be run again.
    """
    spark = batch.sparkSession
    fresh = clean_customer_records(batch)
    update = tables.Update(spark, root)
    update.merge(CUSTOMER_TABLE, fresh, "customer_id", merge_current_records)
    update.commit()
    stored = tables.read_table(spark, root, CUSTOMER_TABLE)
    return fresh if stored is None else stored


def revenue_by_activity(current: DataFrame, flags: DataFrame) -> DataFrame:
    """Monthly orders, revenue and distinct customers by each customer's current activity status.

    Status is 'active', 'inactive' or 'lapsing' from the activity flags, and
    'unknown' for orders of customers without a record.
    """
    status = flags.select(
        "customer_id",
        F.when(F.col("is_active") == 1, "active").when(F.col("is_inactive") == 1, "inactive").otherwise("lapsing").alias("_s"),
    ).dropDuplicates(["customer_id"])
    orders = order_jobs.real_orders(current).where(F.col("order_date").isNotNull())
    j = orders.join(status, "customer_id", "left")
    return j.groupBy(
        F.trunc(F.to_date("order_date"), "month").alias("month"), F.coalesce(F.col("_s"), F.lit("unknown")).alias("status")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def segment_profile(features: DataFrame) -> DataFrame:
    """Per loyalty segment: rows, mean recency, frequency and monetary value, total spend and active share.

    All four labels are present; empty segments have 0 rows and NULL means.
    """
    labels = features.sparkSession.createDataFrame([(s, i) for i, s in enumerate(SEGMENTS)], "loyalty_segment string, _o int")
    agg = features.groupBy("loyalty_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary_value").alias("avg_monetary_value"),
        F.coalesce(F.sum("total_spent"), F.lit(0.0)).alias("total_spent"),
        F.avg("is_active").alias("active_share"),
    )
    return labels.join(agg, "loyalty_segment", "left").select(
        "loyalty_segment", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "avg_recency_days", "avg_frequency", "avg_monetary_value",
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"), "active_share",
    )


# ---------------------------------------------------------------- jobs on landed tables

def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return clean_customer_records(read_export(spark, folder, "customer_records"))


def load_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return load_enrichment_sheet(read_export(spark, folder, "customer_sheet"))


def load_sheet_workbooks(spark: SparkSession, landing: str) -> DataFrame:
    """The enrichment sheet from every workbook (.xlsx) in a landing folder, first row as header."""
    from ..sources import read_workbooks, schemas

    return load_enrichment_sheet(read_workbooks(spark, landing, schemas.CUSTOMER_SHEET))


def load_training_set(spark: SparkSession, folder: str) -> DataFrame:
    return customer_training_set(
        load_customers(spark, folder), order_jobs.load_current_orders(spark, folder), load_sheet(spark, folder)
    )


def load_features(spark: SparkSession, folder: str) -> DataFrame:
    return customer_features(load_training_set(spark, folder))


def run_clean_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    return load_customers(spark, folder)


def run_load_enrichment_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return load_sheet(spark, folder)


def run_build_customer_training_set(spark: SparkSession, folder: str) -> DataFrame:
    return load_training_set(spark, folder)


def run_rfm_base(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_base(load_training_set(spark, folder)).select("customer_id", "recency_days", "frequency", "monetary_value")


def run_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_scores(rfm_base(load_training_set(spark, folder))).select(
        "customer_id", "recency_score", "frequency_score", "monetary_score", "rfm_score"
    )


def run_activity_flags(spark: SparkSession, folder: str) -> DataFrame:
    return activity_flags(rfm_base(load_training_set(spark, folder))).select(
        "customer_id", "recency_days", "is_active", "is_inactive"
    )


def run_engagement_score(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_score(rfm_scores(rfm_base(load_training_set(spark, folder)))).select(
        "customer_id", "engagement_score"
    )


def run_order_growth_and_spending(spark: SparkSession, folder: str) -> DataFrame:
    return growth_and_spending(load_training_set(spark, folder)).select(
        "customer_id", "order_growth_est", "spending_index"
    )


def run_loyalty_segment(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty_segment(rfm_scores(rfm_base(load_training_set(spark, folder)))).select(
        "customer_id", "rfm_score", "loyalty_segment"
    )


def run_loyalty_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return segment_counts(loyalty_segment(rfm_scores(rfm_base(load_training_set(spark, folder)))))


def run_build_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return load_features(spark, folder)


def write_customer_features(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the feature table and return the rows per loyalty segment, empty segments included."""
    write_table(load_features(spark, folder), out_path)
    return segment_counts(spark.read.parquet(out_path))


def run_formatted_customer_phones(spark: SparkSession, folder: str) -> DataFrame:
    return formatted_phones(load_customers(spark, folder))


def run_customer_ages(spark: SparkSession, folder: str) -> DataFrame:
    return customer_ages(load_customers(spark, folder), order_jobs.load_current_orders(spark, folder))


def run_impute_customer_gender(spark: SparkSession, folder: str) -> DataFrame:
    return impute_gender(load_customers(spark, folder))


def run_current_customers_merge(spark: SparkSession, folder: str) -> DataFrame:
    root = f"{checkpoint_dir(spark)}/customers-{uuid.uuid4().hex}"
    merged = merge_into_table(read_export(spark, folder, "customer_records"), root)
    return merged.select("customer_id", "name", "phone", "email", "gender", "updatedat")


def run_revenue_by_activity_month(spark: SparkSession, folder: str) -> DataFrame:
    # The current orders feed both the customer metrics and the monthly split.
    current = reliable_checkpoint(order_jobs.load_current_orders(spark, folder))
    training = customer_training_set(load_customers(spark, folder), current, load_sheet(spark, folder))
    return revenue_by_activity(current, activity_flags(rfm_base(training)))


def run_loyalty_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segment_profile(load_features(spark, folder))
