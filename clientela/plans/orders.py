"""Order-feed jobs: clean orders, current versions and the order reports.

The raw feed holds one row per exported order version, with re-sent copies
and late rows.  ``current_orders`` keeps one row per order id: the version
with the latest ``updatedAt`` instant (then the latest landing time), plus the
number of raw rows seen for that id.  The customer jobs and reports read
``current_orders`` so that superseded versions and copies never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..functions import (
    coerce_numeric,
    format_brl,
    format_count,
    month_start,
    parse_dayfirst,
    parse_iso_instant,
    parse_monthfirst,
    trimmed,
    weekday_monday0,
)
from ..functions.dates import DAYFIRST_PATTERN
from ..operators.cleaning import normalize_headers
from ..operators.joins import attach_stats
from ..operators.versions import latest_per_key
from ..session import reliable_checkpoint
from ..sources import parse_csv_files, read_csv_export, read_export, read_json_records, schemas, write_table

CANCELED = "CANCELED"

CLEAN_COLUMNS = ["order_id", "customer_id", "order_date", "channel", "order_amount"]

CURRENT_COLUMNS = [
    "order_id", "customer_id", "status", "order_date", "channel", "order_amount",
    "updated_at", "received_at", "version_count",
]

# Raw columns that some reports need from the current version, by clean name.
EXTRA_COLUMNS = {
    "store_id": "containerid",
    "payment_method": "paymentmethod",
    "preparation_time": "preparationtime",
    "delivery_time": "deliverytime",
    "city": "city",
    "scheduled_at": "scheduledat",
}


def _typed_orders(raw: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Normalise headers and derive the clean order fields of every raw row."""
    df = normalize_headers(raw)
    return df.select(
        F.col("id").cast("string").alias("order_id"),
        F.col("customer").cast("string").alias("customer_id"),
        parse_dayfirst("createdat").alias("order_date"),
        F.col("saleschannel").alias("channel"),
        coerce_numeric("totalamount").alias("order_amount"),
        F.col("status"),
        parse_iso_instant("updatedat").alias("updated_at"),
        F.col("receivedat").cast("timestamp_ntz").alias("received_at"),
        *[F.col(raw_name).alias(clean) for clean, raw_name in EXTRA_COLUMNS.items() if raw_name in df.columns],
        *kept,
    )


def clean_order_feed(raw: DataFrame) -> DataFrame:
    """The five-column clean order table: every raw row with a customer, dates and amounts parsed.

    Unreadable dates and amounts become NULL and the row is kept.
    """
    return _typed_orders(raw).where(F.col("customer_id").isNotNull()).select(*CLEAN_COLUMNS)


def order_versions(raw: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row with its clean fields, version ordering fields and report columns, and the columns ``kept`` as they are."""
    return _typed_orders(raw, kept)


def current_orders(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per order id: the current version and ``version_count``.

    The current version has the latest ``updatedAt`` instant, then the latest
    landing time.  Among rows still tied, the one with the greatest (customer,
    status, order date, channel, amount, store, payment method, preparation
    and delivery time, city, schedule) wins, NULL counting lowest, so a
    complete copy is preferred to one with missing fields.

    ``extra`` names further clean columns of the current version to keep
    (``store_id``, ``payment_method``, ``preparation_time``, ``delivery_time``,
    ``city``, ``scheduled_at``).
    """
    versions = order_versions(raw)
    # Every report column rides along, in a fixed order, so the same version is
    # chosen whichever columns a job asks for.
    carried = [c for c in EXTRA_COLUMNS if c in versions.columns]
    payload = [c for c in CURRENT_COLUMNS if c not in ("order_id", "version_count")] + carried
    cur = latest_per_key(
        versions,
        key="order_id",
        order_by=["updated_at", "received_at"],
        payload=payload,
        count_as="version_count",
    )
    return cur.select(*CURRENT_COLUMNS, *extra)


def real_orders(current: DataFrame) -> DataFrame:
    """Current orders that belong to a customer."""
    return current.where(F.col("customer_id").isNotNull())


def customer_order_metrics(current: DataFrame) -> DataFrame:
    """Per customer: order count, total (0 if no amounts), mean amount and latest order date.

    Partial aggregation runs before the shuffle, so a walk-in account holding a
    large share of all orders costs one row per map task, not a hot partition.
    """
    return real_orders(current).groupBy("customer_id").agg(
        F.count(F.col("order_id")).alias("total_orders"),
        F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("total_spent"),
        F.avg("order_amount").alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
    )


def active_from_metrics(metrics: DataFrame, days: int = 30) -> DataFrame:
    """Customers whose latest order is at or after the latest order of all minus ``days`` x 24 hours.

    A customer has an order inside the window exactly when their latest order
    is inside it, and the latest order of all is the largest per-customer
    latest order, so the per-customer metrics (one row per customer) are
    enough: the orders are not read again.
    """
    latest = metrics.agg(F.max("last_order_date").alias("_t"))
    cutoff = latest.select((F.col("_t") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("_cutoff"))
    return (
        attach_stats(metrics, cutoff)
        .where(F.col("last_order_date") >= F.col("_cutoff"))
        .select("customer_id", "last_order_date")
    )


def active_customers(current: DataFrame, days: int = 30) -> DataFrame:
    """Customers with an order at or after the latest order date minus ``days`` x 24 hours."""
    return active_from_metrics(customer_order_metrics(current), days)


def channel_order_counts(orders: DataFrame, channel: str = "channel") -> DataFrame:
    """Orders per non-NULL channel value (exact text) and the single most used one.

    ``is_top`` marks the largest count, ties to the smallest channel value.  The
    ranking window runs over the aggregated table, one row per distinct channel.
    """
    counts = (
        orders.where(F.col(channel).isNotNull())
        .groupBy(F.col(channel).alias("channel"))
        .agg(F.count(F.lit(1)).alias("channel_orders"))
    )
    first = F.row_number().over(Window.orderBy(F.col("channel_orders").desc(), F.col("channel").asc()))
    return counts.select("channel", "channel_orders", (first == 1).alias("is_top"))


def order_kpis(current: DataFrame) -> DataFrame:
    """One row: order count, revenue and average ticket with their display text."""
    k = real_orders(current).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"),
        F.avg("order_amount").alias("average_ticket"),
    )
    return k.select(
        "orders", "revenue", "average_ticket",
        format_count("orders").alias("orders_text"),
        format_brl("revenue").alias("revenue_text"),
        format_brl("average_ticket").alias("average_ticket_text"),
    )


def fill_month_gaps(per_month: DataFrame, month: str, zero: dict) -> DataFrame:
    """Add the calendar months missing between the earliest and latest month, with ``zero`` values.

    Each month row emits itself and the empty months up to the next present
    month, so the aggregated input is read once.  The window runs over one row
    per month.
    """
    nxt = F.lead(month).over(Window.orderBy(month))
    with_next = per_month.select("*", F.coalesce(F.add_months(nxt, -1), F.col(month)).alias("_last"))
    spread = with_next.select("*", F.explode(F.sequence(F.col(month), F.col("_last"), F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    own = F.col("_m") == F.col(month)
    cols = [F.col("_m").alias(month)] + [
        F.when(own, F.col(c)).otherwise(F.lit(v)).cast(per_month.schema[c].dataType).alias(c) for c, v in zero.items()
    ]
    return spread.select(*cols)


def monthly_revenue(current: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of order date, months without orders included with 0."""
    dated = real_orders(current).where(F.col("order_date").isNotNull())
    per_month = dated.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"),
    )
    return fill_month_gaps(per_month, "month", {"orders": 0, "revenue": 0.0})


def sales_trend_alert(monthly: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Month-over-month revenue change with ``drop``/``rise``/``stable`` alerts.

    The input is a gap-free month series, so the previous row is the previous
    calendar month; the window runs over the aggregated months only.
    """
    prev = F.lag("revenue").over(Window.orderBy("month"))
    j = monthly.select("month", "revenue", prev.alias("previous_revenue"))
    change = F.when(
        F.col("previous_revenue") != 0,
        F.try_divide(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")),
    )
    return j.select("month", "revenue", "previous_revenue", change.alias("change")).withColumn(
        "alert",
        F.when(F.col("change") < -threshold, "drop").when(F.col("change") > threshold, "rise")
        .when(F.col("change").isNotNull(), "stable"),
    )


def store_monthly_revenue(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, cancellations and revenue per store and month, with store name and city.

    Orders are aggregated per (store, month) before the join, so the join sees
    one row per store and month instead of one per order.
    """
    per = (
        current.where(F.col("order_date").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("status") == CANCELED).alias("canceled_orders"),
            F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"),
        )
    )
    st = stores.select("store_id", F.col("name").alias("store_name"), "city")
    return per.join(st, "store_id").select(
        "store_id", "store_name", "city", "month", "orders", "canceled_orders", "revenue",
        (F.col("canceled_orders") / F.col("orders")).alias("cancel_rate"),
    )


def store_channel_mix(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, revenue, cancellation rate and share of the store's orders per store and sales channel.

    Channels are compared in upper case without surrounding white space; a missing
    channel is one of its own (NULL).  Orders are aggregated before the join and the window.
    """
    name = F.upper(trimmed("channel"))
    per = (
        current.where(F.col("store_id").isNotNull())
        .groupBy("store_id", F.when(name != "", name).alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"),
            (F.count_if(F.col("status") == CANCELED) / F.count(F.lit(1))).alias("cancel_rate"),
        )
    )
    joined = per.join(stores.select("store_id", F.col("name").alias("store_name")), "store_id")
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("store_id"))
    return joined.select("store_id", "store_name", "channel", "orders", "revenue", "cancel_rate", share.alias("order_share"))


def cohort_retention(current: DataFrame) -> DataFrame:
    """Share of the customers with a first order in one month who order again in each later month.

    Every later month up to the latest order is listed, also where nobody returned.  Orders are
    reduced to one row for each customer and month first.
    """
    months = reliable_checkpoint(
        real_orders(current).where(F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("order_month")).distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    returned = (
        months.join(first, "customer_id").where(F.col("order_month") > F.col("cohort_month"))
        .groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("returning"))
    )
    cohorts = attach_stats(
        first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers")), months.agg(F.max("order_month").alias("latest"))
    ).where(F.col("cohort_month") < F.col("latest"))
    later = F.sequence(F.add_months("cohort_month", 1), F.col("latest"), F.expr("interval 1 month"))
    grid = cohorts.select("cohort_month", "customers", F.explode(later).alias("order_month"))
    found = F.coalesce("returning", F.lit(0))
    return grid.join(returned, ["cohort_month", "order_month"], "left").select(
        "cohort_month", "order_month", "customers", found.alias("returning_customers"), (found / F.col("customers")).alias("retention")
    )


def order_date_parts(current: DataFrame) -> DataFrame:
    """Day of week (Monday 0), hour and month of each order's creation time."""
    return current.select(
        "order_id", "order_date",
        weekday_monday0("order_date").alias("weekday"),
        F.hour("order_date").alias("hour"),
        F.month("order_date").alias("month"),
    )


def cancellation_rate_by_channel(current: DataFrame) -> DataFrame:
    """Orders, cancelled orders and rate per (sales channel, payment method), NULL its own group."""
    return current.groupBy("channel", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == CANCELED).alias("canceled"),
    ).withColumn("cancel_rate", F.col("canceled") / F.col("orders"))


def cancellation_rate_by_hour(current: DataFrame) -> DataFrame:
    """Cancellation rate per hour of creation, all 24 hours present."""
    per = (
        current.where(F.col("order_date").isNotNull())
        .groupBy(F.hour("order_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == CANCELED).alias("canceled"))
    )
    hours = current.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(per, "hour", "left").select(
        "hour",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("canceled", F.lit(0)).cast("bigint").alias("canceled"),
        F.try_divide(F.col("canceled"), F.col("orders")).alias("cancel_rate"),
    )


VALIDATION_REASONS = ["missing_customer", "bad_created_at", "bad_amount", "unknown_store", "missing_channel"]


def validate_order_feed(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Every raw row, columns as exported, with ``reasons``: the problems that make it unusable, in a fixed order.

    Header names are matched after trimming and lower-casing.  The store check
    is a left join against the distinct store ids, so it never multiplies rows.
    """
    name = {c.strip().lower(): c for c in raw.columns}

    def col(n):
        return F.col(f"`{name[n]}`")

    ids = stores.select(F.col("store_id").alias("_store")).distinct()
    j = raw.join(ids, col("containerid") == ids["_store"], "left")
    checks = [
        (col("customer").isNull(), "missing_customer"),
        (parse_dayfirst(col("createdat")).isNull(), "bad_created_at"),
        (coerce_numeric(col("totalamount")).isNull(), "bad_amount"),
        (F.col("_store").isNull(), "unknown_store"),
        (col("saleschannel").isNull() | (trimmed(col("saleschannel")) == ""), "missing_channel"),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in checks]))
    return j.withColumn("reasons", reasons).drop("_store")


def order_feed_validation(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Raw rows with at least one problem: order id, landing time and reasons."""
    name = {c.strip().lower(): c for c in raw.columns}
    v = validate_order_feed(raw, stores)
    return v.where(F.size("reasons") > 0).select(
        F.col(f"`{name['id']}`").alias("order_id"), F.col(f"`{name['receivedat']}`").alias("received_at"), "reasons"
    )


def usable_orders(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Raw rows without problems, with their original columns unchanged."""
    v = validate_order_feed(raw, stores)
    return v.where(F.size("reasons") == 0).drop("reasons")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column over all rows: one aggregate pass, then one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)
    ])
    return one.select(F.inline(pairs), F.col("_rows").alias("rows"))


def approx_distinct_customers_by_month(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per month (relative error ``rsd``)."""
    dated = real_orders(current).where(F.col("order_date").isNotNull())
    return dated.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def approx_quantiles_by_group(
    df: DataFrame, group: str, value: str, probs: list[float], out: str, group_as: str | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of ``value`` per group, one row per group and p.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / ``accuracy``) and merges sketches map-side, so a hot group never holds
    its rows in one task.
    """
    g = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias(group_as or group)).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    return g.select(
        group_as or group,
        F.posexplode("_q").alias("_i", out),
    ).select(
        group_as or group,
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        out,
    )


def approx_order_amount_quantiles(current: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per store."""
    return approx_quantiles_by_group(
        current.where(F.col("store_id").isNotNull()), "store_id", "order_amount", list(probs), "amount"
    )


def preview_current_orders(current: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` orders with the smallest order id, numbered 1..n.

    ``orderBy().limit()`` plans as a top-k per task followed by a merge of at
    most ``n`` rows per task.
    """
    head = current.orderBy("order_id").limit(n)
    return head.select(
        F.row_number().over(Window.orderBy("order_id")).cast("int").alias("position"),
        "order_id", "customer_id", "status", "order_date", "channel", "order_amount",
    )


def impute_order_medians(current: DataFrame) -> DataFrame:
    """Fill missing amount, preparation and delivery time with the exact column medians."""
    from ..operators.imputation import impute_median

    df = current.select(
        "order_id", "order_amount",
        F.col("preparation_time").cast("double").alias("preparation_time"),
        F.col("delivery_time").cast("double").alias("delivery_time"),
    )
    return impute_median(df, ["order_amount", "preparation_time", "delivery_time"])


# ---------------------------------------------------------------- jobs on landed tables

def load_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "raw_orders")


def load_current_orders(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return current_orders(load_raw_orders(spark, folder), extra)


def run_clean_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return clean_order_feed(load_raw_orders(spark, folder))


def clean_order_feed_from_csv(spark: SparkSession, landing: str) -> DataFrame:
    """The clean order table from an export landed as CSV, each file read by its own separator and header."""
    return clean_order_feed(read_csv_export(spark, landing, schemas.RAW_ORDERS))


def raw_orders_from_csv(files: DataFrame) -> DataFrame:
    """The raw order table from landed CSV files (source_file, received_at, content), with each row's file."""
    exported = T.StructType([f for f in schemas.RAW_ORDERS.fields if f.name != "receivedAt"])
    return parse_csv_files(files, exported).select("source_file", *exported.names, F.col("received_at").alias("receivedAt"))


def run_csv_order_export(spark: SparkSession, folder: str) -> DataFrame:
    return raw_orders_from_csv(read_export(spark, folder, "raw_orders_csv"))


def order_dates_by_file(files: DataFrame) -> DataFrame:
    """The order dates of landed CSV files of which some write days first and others months first.

    ``date_order`` is the order under which more of the file's slash dates exist in the calendar, or
    'unclear' if neither has more; such files are read day-first.  Files are parsed once.
    """
    rows = reliable_checkpoint(raw_orders_from_csv(files).select(
        "source_file", F.col("id").alias("order_id"), F.col("createdAt").alias("created_at")
    ))
    text = trimmed("created_at")
    date = F.when(text.rlike(DAYFIRST_PATTERN), F.regexp_extract(text, r"^[\d/]+", 0))
    lead = F.count(parse_dayfirst(date)) - F.count(parse_monthfirst(date))
    orders = rows.groupBy("source_file").agg(
        F.when(lead > 0, "day-first").when(lead < 0, "month-first").otherwise("unclear").alias("date_order")
    )
    read = F.when(F.col("date_order") == "month-first", parse_monthfirst("created_at")).otherwise(parse_dayfirst("created_at"))
    return rows.join(orders, "source_file").select("source_file", "order_id", "created_at", "date_order", read.alias("order_date"))


def raw_orders_from_json(spark: SparkSession, landing: str) -> DataFrame:
    """The raw order table from an export landed as JSON files of records."""
    return read_json_records(spark, landing, schemas.RAW_ORDERS)


def write_csv_order_export(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the raw order table that the order jobs read, replacing the previous one."""
    write_table(run_csv_order_export(spark, folder).drop("source_file"), out_path)


def write_clean_order_feed(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the clean order table, replacing the previous one."""
    write_table(run_clean_order_feed(spark, folder), out_path)


def run_current_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return load_current_orders(spark, folder)


def run_customer_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_metrics(load_current_orders(spark, folder))


def run_active_customers_30d(spark: SparkSession, folder: str) -> DataFrame:
    return active_customers(load_current_orders(spark, folder))


def run_channel_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return channel_order_counts(real_orders(load_current_orders(spark, folder)))


def run_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return order_kpis(load_current_orders(spark, folder))


def run_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue(load_current_orders(spark, folder))


def run_sales_trend_alert(spark: SparkSession, folder: str) -> DataFrame:
    return sales_trend_alert(monthly_revenue(load_current_orders(spark, folder)))


def run_store_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    cur = load_current_orders(spark, folder, extra=("store_id",))
    return store_monthly_revenue(cur, read_export(spark, folder, "stores"))


def run_store_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return store_channel_mix(load_current_orders(spark, folder, extra=("store_id",)), read_export(spark, folder, "stores"))


def run_customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(load_current_orders(spark, folder))


def run_order_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    return order_date_parts(load_current_orders(spark, folder))


def run_cancellation_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_rate_by_channel(load_current_orders(spark, folder, extra=("payment_method",)))


def run_cancellation_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_rate_by_hour(load_current_orders(spark, folder))


def run_order_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    return order_feed_validation(load_raw_orders(spark, folder), read_export(spark, folder, "stores"))


def run_order_feed_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts(load_raw_orders(spark, folder))


def run_approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_by_month(load_current_orders(spark, folder))


def run_approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_amount_quantiles(load_current_orders(spark, folder, extra=("store_id",)))


def run_preview_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return preview_current_orders(load_current_orders(spark, folder))


def run_impute_order_medians(spark: SparkSession, folder: str) -> DataFrame:
    cur = load_current_orders(spark, folder, extra=("preparation_time", "delivery_time"))
    # The medians need one pass and the fill another; materialising the
    # current orders avoids reading and de-duplicating the feed twice.
    return impute_order_medians(reliable_checkpoint(cur.select("order_id", "order_amount", "preparation_time", "delivery_time")))


def write_validated_feed(spark: SparkSession, folder: str, quarantine_path: str, usable_path: str) -> None:
    """Write the quarantined rows with their reasons, and the usable rows unchanged, in one validation pass."""
    checked = reliable_checkpoint(validate_order_feed(load_raw_orders(spark, folder), read_export(spark, folder, "stores")))
    write_table(checked.where(F.size("reasons") > 0), quarantine_path)
    write_table(checked.where(F.size("reasons") == 0).drop("reasons"), usable_path)


def run_usable_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without any validation problem, columns as exported."""
    return usable_orders(load_raw_orders(spark, folder), read_export(spark, folder, "stores"))
