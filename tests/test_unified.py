"""Orders and customers put together from several sources, against plain Python over the same rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from clientela.plans import documents, orders, unified
from clientela.sources import read_export

from .helpers import canon, spark_rows


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_every_order_counts_once(spark, data_root, name):
    folder = f"{data_root}/{name}"
    feed = orders.load_current_orders(spark, folder, ("store_id",))
    exported = orders.current_orders(orders.run_csv_order_export(spark, folder), ("store_id",))
    docs = documents.run_ingest_order_documents(spark, folder)
    best, held = {}, {}
    for place, rows in enumerate((feed.collect(), exported.collect(), docs.collect())):
        for r in rows:
            if r.order_id is None or (place == 2 and r.is_test):
                continue
            if place == 2:
                values = (r.customer_id, r.merchant_id, r.status, r.created_at, r.sales_channel, r.order_amount, r.updated_at)
            else:
                values = (r.customer_id, r.store_id, r.status, r.order_date, r.channel, r.order_amount, r.updated_at)
            version = (r.updated_at or datetime.min, place)
            held.setdefault(r.order_id, []).append(unified.ORDER_SOURCES[place])
            if r.order_id not in best or version > best[r.order_id][0]:
                best[r.order_id] = version, values
    want = sorted(tuple(map(canon, (i, *v, unified.ORDER_SOURCES[p], sorted(held[i])))) for i, ((_, p), v) in best.items())
    got = unified.unified_orders(feed, exported, docs)
    assert sorted(spark_rows(got, got.columns).elements()) == want


def test_contacts_take_the_newer_value_that_exists(spark):
    """The customers are made up for the test."""
    exported = spark.createDataFrame([
        ("a", " Ana ", "123.456-7", "f", "1990-02-30", "11987654321", "ANA@x.org ", "2025-01-01T00:00:00Z"),
        ("b", "Bea", None, None, None, None, "", None),
        ("d", "Old", "1", "m", None, "", None, "2025-01-01T00:00:00Z"),
    ], "customer_id string, name string, taxid string, gender string, dateofbirth string, phone string, email string, updatedat string")
    documents_ = spark.createDataFrame([
        ("a", None, "--", "", "01/02/1990", ["?", "5511911112222"], ["  ", "new@x.org"], datetime(2025, 1, 2)),
        ("c", "Cid", "9", "M", None, [], [], None),
        ("d", "Same time", None, None, None, [], [], datetime(2025, 1, 1)),
    ], "customer_id string, name string, tax_id string, gender string, date_of_birth string, phones array<string>, emails array<string>, "
       "updated_at timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in unified.unified_customers(exported, documents_).collect()}
    assert got == {
        "a": ("Ana", "1234567", "F", date(1990, 2, 1), "+55 (11) 91111-2222", "new@x.org", datetime(2025, 1, 2), True, True),
        "b": ("Bea", None, None, None, None, None, None, True, False),
        "c": ("Cid", "9", "M", None, None, None, None, False, True),
        "d": ("Same time", "1", "M", None, None, None, datetime(2025, 1, 1), True, True),
    }


def test_landed_customers_are_each_one_record(spark, data_root):
    folder = f"{data_root}/odd"
    got = unified.run_unified_customers(spark, folder).toPandas()
    ids = {r[0] for r in read_export(spark, folder, "customer_records").select("id").collect()}
    assert got.customer_id.is_unique and set(got[got.in_export].customer_id) == ids - {None}
    assert (got.in_export | got.in_documents).all()


def test_each_file_has_its_own_date_order(spark):
    head, received = "id;createdAt\n", datetime(2025, 1, 1)
    files = spark.createDataFrame([
        ("day", received, head + "1;13/02/2025 10:00\n2;02/03/2025\n3;2025-01-02T03:04:05Z\n4;31/31/2025\n"),
        ("month", received, head + "1; 02/13/2025 10:00\n2;03/02/2025\n2;03/02/2025\n3;13/01/2025\n4;12/31/2024\n5;soon\n"),
        ("either", received, head + "1;02/03/2025\n2;\n"),
        ("empty", received, None),
    ], "source_file string, received_at timestamp_ntz, content string")
    got = sorted(((r.source_file, r.date_order, r.order_id, r.order_date) for r in orders.order_dates_by_file(files).collect()), key=str)
    assert got == sorted([
        ("day", "day-first", "1", datetime(2025, 2, 13, 10)), ("day", "day-first", "2", datetime(2025, 3, 2)),
        ("day", "day-first", "3", datetime(2025, 1, 2, 3, 4, 5)), ("day", "day-first", "4", None),
        ("month", "month-first", "1", datetime(2025, 2, 13, 10)), ("month", "month-first", "2", datetime(2025, 3, 2)),
        ("month", "month-first", "2", datetime(2025, 3, 2)), ("month", "month-first", "3", None),
        ("month", "month-first", "4", datetime(2024, 12, 31)), ("month", "month-first", "5", None),
        ("either", "unclear", "1", datetime(2025, 3, 2)), ("either", "unclear", "2", None),
    ], key=str)
