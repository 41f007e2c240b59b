"""One table of orders and one of customers from all the forms in which they are delivered.

Orders arrive in the order feed, in CSV exports and as JSON documents; customers in the customer
export and as JSON documents.  Each source is first reduced to one row per id.  What remains is put
together by associative aggregates, so the order in which sources are read never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import format_phone_br, parse_birth_date, parse_iso_instant, trimmed
from ..sources import read_export, write_table
from . import customer_documents as customer_docs
from . import customers as customer_jobs
from . import documents as order_docs
from . import orders as order_jobs

#: Of versions updated at the same time, the one from the later source in this list counts.
ORDER_SOURCES = ("feed", "csv", "document")
ORDER_VALUES = ("customer_id", "store_id", "status", "order_date", "channel", "order_amount", "updated_at")


def unified_orders(feed: DataFrame, exported: DataFrame, documents: DataFrame) -> DataFrame:
    """The latest version of every order in any source, with ``source`` and ``sources``, all that hold the order.

    ``feed`` and ``exported`` are current orders with their store, ``documents`` ingested order documents.
    Test orders and rows without an order id are left out.  Values are never mixed between sources.
    """
    flat = documents.where("is_test IS NOT TRUE").select(
        "order_id", "customer_id", F.col("merchant_id").alias("store_id"), "status", F.col("created_at").alias("order_date"),
        F.col("sales_channel").alias("channel"), "order_amount", "updated_at",
    )
    every = None
    for place, rows in enumerate((feed, exported, flat)):
        version = F.struct(F.col("updated_at").alias("at"), F.lit(place).alias("place"), *ORDER_VALUES)
        own = rows.where(F.col("order_id").isNotNull()).select("order_id", version.alias("version"))
        every = own if every is None else every.unionByName(own)
    names = F.array(*map(F.lit, ORDER_SOURCES))
    held = F.array_sort(F.transform(F.collect_set("version.place"), lambda p: F.get(names, p)))
    latest = every.groupBy("order_id").agg(F.max("version").alias("v"), held.alias("sources"))
    return latest.select("order_id", *[f"v.{c}" for c in ORDER_VALUES], F.get(names, F.col("v.place")).alias("source"), "sources")


def _first(values: str, clean) -> Column:
    """The first value of a list that isn't empty once it is cleaned."""
    return F.get(F.filter(F.transform(values, clean), lambda v: v != ""), 0)


def _email(value: Column) -> Column:
    return F.lower(trimmed(value))


def unified_customers(exported: DataFrame, documents: DataFrame) -> DataFrame:
    """One contact record per customer: each value from the source updated later that has it.

    ``exported`` holds current customer records, ``documents`` ingested customer documents, which count where
    both were updated at the same time.  Values are cleaned first; one that is empty then counts as missing.
    """

    def contact(rows: DataFrame, place: int, updated: Column, tax_id: str, birth: str, phone: Column, email: Column) -> DataFrame:
        return rows.where(F.col("customer_id").isNotNull()).select(
            "customer_id", F.struct(updated.alias("at"), F.lit(place).alias("place")).alias("age"), trimmed("name").alias("name"),
            F.regexp_replace(tax_id, "[^0-9]", "").alias("tax_id"), F.upper(trimmed("gender")).alias("gender"),
            parse_birth_date(birth).alias("birth_date"), phone.alias("phone"), email.alias("email"),
        )

    both = contact(
        exported, 0, parse_iso_instant("updatedat"), "taxid", "dateofbirth", format_phone_br("phone"), _email(F.col("email"))
    ).unionByName(contact(
        documents, 1, F.col("updated_at"), "tax_id", "date_of_birth", _first("phones", format_phone_br), _first("emails", _email)
    ))

    def newest(name: str) -> Column:
        missing = F.col(name).isNull() if name == "birth_date" else F.coalesce(F.col(name), F.lit("")) == ""
        return F.max(F.when(~missing, F.struct("age", name)))[name].alias(name)

    return both.groupBy("customer_id").agg(
        *map(newest, ("name", "tax_id", "gender", "birth_date", "phone", "email")), F.max("age.at").alias("updated_at"),
        (F.min("age.place") == 0).alias("in_export"), (F.max("age.place") == 1).alias("in_documents"),
    )


# ---------------------------------------------------------------- jobs on landed tables

def run_unified_orders(spark: SparkSession, folder: str) -> DataFrame:
    exported = order_jobs.current_orders(order_jobs.run_csv_order_export(spark, folder), ("store_id",))
    return unified_orders(
        order_jobs.load_current_orders(spark, folder, ("store_id",)), exported, order_docs.run_ingest_order_documents(spark, folder)
    )


def run_unified_customers(spark: SparkSession, folder: str) -> DataFrame:
    exported = customer_jobs.clean_customer_records(read_export(spark, folder, "customer_records"))
    return unified_customers(exported, customer_docs.run_customer_document_ingest(spark, folder))


def write_unified_orders(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the unified order table, replacing the previous one."""
    write_table(run_unified_orders(spark, folder), out_path)


def write_unified_customers(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the unified customer table, replacing the previous one."""
    write_table(run_unified_customers(spark, folder), out_path)
