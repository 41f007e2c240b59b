"""Order documents: parse landed JSON bodies under the order schema,
quarantine malformed ones, keep one delivery per document id and flatten the
items, options, payments and status history into tables.

Parsing is ``from_json`` with an explicit schema and a corrupt-record column,
so it runs in the JVM on each partition; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..functions import parse_iso_instant, trimmed
from ..operators.joins import attach_stats
from ..operators.versions import latest_per_key
from ..session import reliable_checkpoint
from ..sources import read_export, write_table
from ..sources.documents import CORRUPT, ORDER_DOCUMENT

CANCELED = "CANCELED"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
FAR_FUTURE = "9999-12-31 00:00:00"


def parse_documents(landed: DataFrame, schema: T.StructType = ORDER_DOCUMENT) -> DataFrame:
    """Every landed row with ``doc`` (the parsed document) and ``well_formed``.

    Apart from white space around it, a well-formed body is exactly one JSON object:
    as the only entry of a list, it parses to a list of one.
    """
    text = trimmed("body")
    parsed = landed.withColumn("doc", F.from_json(text, schema, {**STRICT, "columnNameOfCorruptRecord": CORRUPT}))
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    ok = (
        text.startswith("{") & text.endswith("}") & (F.size(alone) == 1)
        & F.col("doc").isNotNull()
        & F.col(f"doc.{CORRUPT}").isNull()
    )
    return parsed.withColumn("well_formed", F.coalesce(ok, F.lit(False)))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Landed rows whose body is not a well-formed document, exactly as landed."""
    return parsed.where(~F.col("well_formed")).select("received_at", "source_file", "body")


def chosen_documents(parsed: DataFrame) -> DataFrame:
    """One row per document id: the delivery with the latest ``updatedAt``, then the earliest landing.

    Also counts the well-formed deliveries of each id.
    """
    good = parsed.where(F.col("well_formed")).select(
        F.col("doc.id").alias("order_id"),
        parse_iso_instant(F.col("doc.updatedAt")).alias("_updated"),
        # Larger for earlier landings, so that max() prefers the first delivery.
        F.timestamp_diff("MICROSECOND", F.col("received_at"), F.lit(FAR_FUTURE).cast("timestamp_ntz")).alias("_earliness"),
        "received_at", "source_file", "doc",
    )
    return latest_per_key(
        good, "order_id", ["_updated", "_earliness"], ["received_at", "source_file", "doc"], count_as="deliveries"
    )


def whole(c: Column) -> Column:
    """A whole number written as 2 or 2.0; one with a fraction, such as half a portion, has none and gives NULL."""
    return F.when(c == F.floor(c), c.cast("bigint"))


def _items_size(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def document_table(chosen: DataFrame) -> DataFrame:
    """The flat order-document table, one row per document id."""
    d = F.col("doc")
    return chosen.select(
        "order_id",
        parse_iso_instant(d["createdAt"]).alias("created_at"),
        parse_iso_instant(d["updatedAt"]).alias("updated_at"),
        d["status"].alias("status"),
        d["salesChannel"].alias("sales_channel"),
        d["orderType"].alias("order_type"),
        d["isTest"].alias("is_test"),
        d["merchant"]["id"].alias("merchant_id"),
        d["customer"]["id"].alias("customer_id"),
        d["total"]["orderAmount"].alias("order_amount"),
        d["total"]["subTotal"].alias("sub_total"),
        d["total"]["deliveryFee"].alias("delivery_fee"),
        d["total"]["benefits"].alias("benefits"),
        _items_size(d["items"]).alias("item_count"),
        d["delivery"]["deliveryAddress"]["city"].alias("delivery_city"),
        "received_at", "source_file", "deliveries",
    )


def _exploded_items(chosen: DataFrame) -> DataFrame:
    return chosen.select("order_id", F.col("doc.isTest").alias("is_test"), F.explode("doc.items").alias("item"))


def document_items(chosen: DataFrame) -> DataFrame:
    """One row per item of every chosen document."""
    it = F.col("item")
    return _exploded_items(chosen).select(
        "order_id",
        whole(it["index"]).alias("item_index"),
        it["id"].alias("item_id"),
        it["externalCode"].alias("external_code"),
        it["name"].alias("name"),
        whole(it["quantity"]).alias("quantity"),
        it["unitPrice"].alias("unit_price"),
        it["optionsPrice"].alias("options_price"),
        it["totalPrice"].alias("total_price"),
        _items_size(it["options"]).alias("option_count"),
    )


def document_item_options(chosen: DataFrame) -> DataFrame:
    """One row per chosen option of every item."""
    items = _exploded_items(chosen).select("order_id", whole(F.col("item.index")).alias("item_index"), F.explode("item.options").alias("o"))
    o = F.col("o")
    return items.select(
        "order_id", "item_index",
        whole(o["index"]).alias("option_index"), o["id"].alias("option_id"), o["externalCode"].alias("external_code"),
        o["name"].alias("name"), whole(o["quantity"]).alias("quantity"), o["unitPrice"].alias("unit_price"),
        o["totalPrice"].alias("total_price"),
    )


def document_payments(chosen: DataFrame) -> DataFrame:
    """One row per payment method entry, numbered from 1 in document order."""
    p = chosen.select("order_id", F.posexplode("doc.payments.methods").alias("_pos", "m"))
    m = F.col("m")
    return p.select(
        "order_id", (F.col("_pos") + 1).cast("int").alias("payment_no"),
        m["method"].alias("method"), m["type"].alias("type"), m["currency"].alias("currency"),
        m["value"].alias("value"), m["prepaid"].alias("prepaid"), m["cash"]["changeFor"].alias("change_for"),
    )


def document_status_history(chosen: DataFrame) -> DataFrame:
    """One row per recorded action with whole minutes since the previous one.

    The previous step is read from the same array before exploding, so no
    window or shuffle is needed.
    """
    steps = F.transform(
        F.col("doc.actions"),
        lambda a, i: F.struct(
            (i + 1).cast("int").alias("step"), a["status"].alias("status"), a["user"].alias("user"),
            parse_iso_instant(a["createdAt"]).alias("at"),
            F.when(i > 0, parse_iso_instant(F.element_at(F.col("doc.actions"), i)["createdAt"])).alias("_prev"),
        ),
    )
    h = chosen.select("order_id", F.explode(steps).alias("s")).select("order_id", "s.*")
    return h.select(
        "order_id", "step", "status", "user", "at",
        F.timestamp_diff("MINUTE", F.col("_prev"), F.col("at")).alias("minutes_since_previous"),
    )


def item_sales(chosen: DataFrame) -> DataFrame:
    """Distinct orders, quantity and revenue per item name, test orders excluded.

    Items are first reduced to one row per (name, order), so the per-name
    step is a plain partial aggregation even for an item in most orders.
    """
    it = _exploded_items(chosen).where(~F.coalesce(F.col("is_test"), F.lit(False)))
    per_order = it.groupBy(F.col("item.name").alias("name"), "order_id").agg(
        F.sum("item.quantity").alias("_q"), F.sum("item.totalPrice").alias("_r")
    )
    return per_order.groupBy("name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_q").cast("bigint").alias("quantity"), F.sum("_r").alias("revenue")
    )


def items_together(chosen: DataFrame) -> DataFrame:
    """Pairs of item names found in the same orders, with the lift over chance; test orders excluded.

    Pairs are formed inside each order, whose few items bound them, and counted before they are shuffled.
    """
    names = F.array_sort(F.array_distinct(F.array_compact(F.col("doc.items.name"))))
    baskets = chosen.where(~F.coalesce(F.col("doc.isTest"), F.lit(False))).select(names.alias("names")).where(F.size("names") > 0)
    baskets = reliable_checkpoint(baskets)
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))
    )))
    together = baskets.select(F.inline(pairs)).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
    single = baskets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    counted = (
        together.join(single.select(F.col("name").alias("item_a"), F.col("n").alias("orders_a")), "item_a")
        .join(single.select(F.col("name").alias("item_b"), F.col("n").alias("orders_b")), "item_b")
    )
    lift = F.col("orders").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return attach_stats(counted, baskets.agg(F.count(F.lit(1)).alias("_all"))).select(
        "item_a", "item_b", "orders", "orders_a", "orders_b", lift.alias("lift")
    )


def delivery_cities(documents: DataFrame) -> DataFrame:
    """Delivery orders, mean order amount and cancelled share per delivery city, test orders excluded."""
    d = documents.where(F.col("delivery_city").isNotNull() & ~F.coalesce(F.col("is_test"), F.lit(False)))
    return d.groupBy("delivery_city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("order_amount").alias("avg_amount"),
        (F.count_if(F.col("status") == CANCELED) / F.count(F.lit(1))).alias("canceled_share"),
    )


# ---------------------------------------------------------------- jobs on landed tables

def load_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_documents(read_export(spark, folder, "order_docs"))


def load_chosen(spark: SparkSession, folder: str) -> DataFrame:
    return chosen_documents(load_parsed(spark, folder))


def write_order_documents(spark: SparkSession, folder: str, out_path: str, quarantine_path: str) -> None:
    """Write the nested document table (one row per id) and the quarantined bodies."""
    parsed = load_parsed(spark, folder)
    write_table(quarantine(parsed), quarantine_path)
    write_table(chosen_documents(parsed), out_path)


def run_ingest_order_documents(spark, folder):
    return document_table(load_chosen(spark, folder))


def run_order_document_quarantine(spark, folder):
    return quarantine(load_parsed(spark, folder))


def run_order_document_items(spark, folder):
    return document_items(load_chosen(spark, folder))


def run_order_document_item_options(spark, folder):
    return document_item_options(load_chosen(spark, folder))


def run_order_document_payments(spark, folder):
    return document_payments(load_chosen(spark, folder))


def run_order_document_status_history(spark, folder):
    return document_status_history(load_chosen(spark, folder))


def run_document_item_sales(spark, folder):
    return item_sales(load_chosen(spark, folder))


def run_document_delivery_cities(spark, folder):
    return delivery_cities(document_table(load_chosen(spark, folder)))


def run_items_bought_together(spark, folder):
    return items_together(load_chosen(spark, folder))
