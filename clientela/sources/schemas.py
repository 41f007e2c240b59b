"""Explicit schemas of the landed exports, in the exports' own column names."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_ORDERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("containerId", T.StringType()),
    T.StructField("displayId", T.StringType()),
    T.StructField("integrationId", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("extraInfo", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("scheduledAt", T.StringType()),
    T.StructField("totalAmount", T.StringType()),
    T.StructField("preparationTime", T.LongType()),
    T.StructField("takeOutTimeInSeconds", T.LongType()),
    T.StructField("salesChannel", T.StringType()),
    T.StructField("paymentMethod", T.StringType()),
    T.StructField("deliveryTime", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("receivedAt", T.TimestampNTZType()),
])

CUSTOMER_RECORDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("taxId", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("externalCode", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("dateOfBirth", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("enrichedBy", T.StringType()),
    T.StructField("enrichedAt", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("createdBy", T.StringType()),
    T.StructField("updatedBy", T.StringType()),
])

CUSTOMER_SHEET = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("favorite_item", T.StringType()),
    T.StructField("loyalty_points", T.LongType()),
    T.StructField("opt_in", T.BooleanType()),
    T.StructField("notes", T.StringType()),
])

ORDER_DOCS = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("body", T.StringType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("doc", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("active", T.BooleanType()),
])

RENTALS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("area", T.LongType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("bathroom", T.IntegerType()),
    T.StructField("parking_spaces", T.IntegerType()),
    T.StructField("floor", T.StringType()),
    T.StructField("animal", T.StringType()),
    T.StructField("furniture", T.StringType()),
    T.StructField("hoa", T.StringType()),
    T.StructField("rent_amount", T.StringType()),
    T.StructField("property_tax", T.StringType()),
    T.StructField("fire_insurance", T.StringType()),
    T.StructField("total", T.StringType()),
])

RENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("city", T.StringType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("bathroom", T.IntegerType()),
    T.StructField("parking_spaces", T.IntegerType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("animal", T.StringType()),
    T.StructField("furniture", T.StringType()),
    T.StructField("hoa", T.DoubleType()),
    T.StructField("property_tax", T.DoubleType()),
    T.StructField("fire_insurance", T.DoubleType()),
])

TRACK_RESULTS = T.StructType([
    T.StructField("cohort_id", T.LongType()),
    T.StructField("cohort_start", T.TimestampNTZType()),
    T.StructField("track", T.StringType()),
    T.StructField("applicants", T.LongType()),
    T.StructField("passed", T.LongType()),
])

CUSTOMER_DOCS = ORDER_DOCS

RAW_ORDERS_CSV = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

CUSTOMER_SHEET_FILES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

BY_NAME = {
    "raw_orders": RAW_ORDERS,
    "customer_records": CUSTOMER_RECORDS,
    "customer_sheet": CUSTOMER_SHEET,
    "customer_sheet_files": CUSTOMER_SHEET_FILES,
    "order_docs": ORDER_DOCS,
    "customer_docs": CUSTOMER_DOCS,
    "raw_orders_csv": RAW_ORDERS_CSV,
    "stores": STORES,
    "rentals": RENTALS,
    "rent_requests": RENT_REQUESTS,
    "track_results": TRACK_RESULTS,
}
