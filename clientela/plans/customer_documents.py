"""Customer documents: parse landed JSON bodies, quarantine malformed ones, keep one document
per customer, and count whom each store's marketing segments can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import parse_iso_instant
from ..sources import read_export, write_table
from ..sources.documents import CUSTOMER_DOCUMENT
from . import orders as order_jobs
from .documents import STRICT, parse_documents, quarantine

LATEST = (1 << 63) - 1


def parse_customer_documents(landed: DataFrame) -> DataFrame:
    """Every landed row with ``doc`` and ``well_formed``: one JSON object whose id is a text and whose lists hold objects."""
    parsed = parse_documents(landed, CUSTOMER_DOCUMENT)
    # The parsed document holds a number as a text too.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), "$.id", "variant"))
    return parsed.withColumn("well_formed", F.col("well_formed") & F.coalesce(kind == "STRING", F.lit(False)))


def chosen_customers(parsed: DataFrame) -> DataFrame:
    """The latest document of each customer and ``deliveries``, the number of well-formed ones.

    Of equally late documents the first landed counts, then the smaller file name and body.
    """
    updated = F.unix_micros(parse_iso_instant(F.col("doc.updatedAt")).cast("timestamp"))
    order = F.struct(F.coalesce(-updated, F.lit(LATEST)).alias("age"), "received_at", "source_file", "body", "doc")
    best = parsed.where("well_formed").groupBy(F.col("doc.id").alias("customer_id")).agg(
        F.min(order).alias("best"), F.count(F.lit(1)).alias("deliveries")
    )
    return best.select("customer_id", "best.doc", "best.received_at", "best.source_file", "deliveries")


def _texts(entries: str, value) -> Column:
    """The non-NULL values of a list's entries; an empty list if there is none."""
    return F.coalesce(F.array_compact(F.transform(F.col(entries), value)), F.array().cast("array<string>"))


def _phone(entry: Column) -> Column:
    parts = [F.coalesce(entry[c], F.lit("")) for c in ("countryCode", "areaCode")]
    return F.concat(*parts, entry["phoneNumber"])


def customer_table(chosen: DataFrame) -> DataFrame:
    """One flat row per customer with lists of phones, e-mails, segment names and store ids."""
    d = F.col("doc")
    return chosen.select(
        "customer_id", d["name"].alias("name"), d["taxId"].alias("tax_id"), d["gender"].alias("gender"),
        d["dateOfBirth"].alias("date_of_birth"), d["status"].try_cast("int").alias("status"),
        parse_iso_instant(d["createdAt"]).alias("created_at"), parse_iso_instant(d["updatedAt"]).alias("updated_at"),
        _texts("doc.customerPhone", _phone).alias("phones"),
        _texts("doc.customerEmail", lambda e: e["email"]).alias("emails"),
        _texts("doc.segmentCustomer", lambda e: F.get_json_object(e["segment"], "$.name")).alias("segments"),
        _texts("doc.customerStore", lambda e: e["storeId"]).alias("store_ids"),
        "received_at", "source_file", "deliveries",
    )


def segment_reach(chosen: DataFrame, active: DataFrame) -> DataFrame:
    """Per store and segment: customers, those with a phone or e-mail, and those among the ``active`` ones."""
    segment = F.transform("doc.segmentCustomer", lambda e: F.struct(
        F.get_json_object(e["segment"], "$.storeId").alias("store_id"), F.get_json_object(e["segment"], "$.name").alias("segment")
    ))
    members = chosen.select(
        "customer_id",
        (F.size(_texts("doc.customerPhone", _phone)) > 0).alias("phone"),
        (F.size(_texts("doc.customerEmail", lambda e: e["email"])) > 0).alias("email"),
        F.array_distinct(segment).alias("segments"),
    )
    recent = active.select("customer_id", F.lit(True).alias("recent"))
    entries = members.join(recent, "customer_id", "left").select("*", F.inline("segments"))
    return entries.where("store_id IS NOT NULL AND segment IS NOT NULL").groupBy("store_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("phone").alias("with_phone"), F.count_if("email").alias("with_email"),
        F.count_if(F.col("phone") | F.col("email")).alias("reachable"), F.count_if("recent").alias("recent_buyers"),
    )


# ---------------------------------------------------------------- jobs on landed tables

def load_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_customer_documents(read_export(spark, folder, "customer_docs"))


def write_customer_documents(spark: SparkSession, folder: str, out_path: str, quarantine_path: str) -> None:
    """Write the customer table and the malformed bodies as landed, replacing the previous ones."""
    parsed = load_parsed(spark, folder)
    write_table(quarantine(parsed), quarantine_path)
    write_table(customer_table(chosen_customers(parsed)), out_path)


def run_customer_document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return customer_table(chosen_customers(load_parsed(spark, folder)))


def run_segment_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    active = order_jobs.active_customers(order_jobs.load_current_orders(spark, folder))
    return segment_reach(chosen_customers(load_parsed(spark, folder)), active)
