"""Customer documents against plain Python, and counts of segments and item pairs."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from clientela.plans import customer_documents as docs, documents, orders
from clientela.sources import read_export


def usable(body):
    try:
        d = json.loads(body)
    except ValueError:
        return None
    lists = [d.get(k) or [] for k in ("customerPhone", "customerEmail", "segmentCustomer", "customerStore")] if isinstance(d, dict) else [None]
    good = all(isinstance(v, list) and all(isinstance(e, dict) for e in v) for v in lists)
    return d if good and isinstance(d.get("id"), str) else None


def chosen_by_hand(spark, folder):
    best, deliveries = {}, Counter()
    for r in read_export(spark, folder, "customer_docs").collect():
        d = usable(r.body)
        if d:
            deliveries[d["id"]] += 1
            best.setdefault(d["id"], []).append((r.received_at, r.source_file, r.body, d))
    for k, rows in best.items():
        latest = max(d["updatedAt"] or "" for *_, d in rows)
        best[k] = min((r for r in rows if (r[3]["updatedAt"] or "") == latest), key=lambda r: r[:3])
    return best, deliveries


def test_one_row_per_customer(spark, data_root):
    folder = f"{data_root}/sf0.01"
    best, deliveries = chosen_by_hand(spark, folder)
    got = {r.customer_id: r for r in docs.run_customer_document_ingest(spark, folder).collect()}
    assert got.keys() == best.keys()
    for k, (received, source, _, d) in best.items():
        r = got[k]
        assert (r.received_at, r.source_file, r.deliveries, r.name, r.status) == (received, source, deliveries[k], d["name"], d["status"])
        assert r.phones == [
            (p.get("countryCode") or "") + (p.get("areaCode") or "") + p["phoneNumber"] for p in d["customerPhone"] or [] if p.get("phoneNumber") is not None
        ]
        assert r.emails == [e["email"] for e in d["customerEmail"] or [] if e.get("email") is not None]
        assert r.store_ids == [e["storeId"] for e in d["customerStore"] or [] if e.get("storeId") is not None]
        assert r.segments == [e["segment"]["name"] for e in d["segmentCustomer"] or [] if (e.get("segment") or {}).get("name") is not None]


def test_malformed_bodies_are_quarantined(spark):
    # Made-up bodies; the first three are well-formed.
    bodies = [
        '{"id":"a"}', '\n{"id":"b","customerPhone":null,"customerEmail":[]}\t', '{"id":"c","status":"x","segmentCustomer":[{"segment":"y"}]}',
        '{"id":1}', '{"id":null}', "{}", '{"id":"d","customerPhone":"none"}', '{"id":"e","customerEmail":["x"]}',
        '{"id":"f"}{"id":"g"}', '{"id":"h"', '["i"]', "", '{"id":"j","customerStore":{"storeId":"s"}}',
    ]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        F.lit("2025-01-01").cast("timestamp_ntz").alias("received_at"), F.lit("f").alias("source_file"), "body"
    )
    parsed = docs.parse_customer_documents(rows)
    assert {r.body for r in parsed.where("well_formed").collect()} == {*bodies[:3]}
    assert documents.quarantine(parsed).count() == len(bodies) - 3


def test_segments_count_each_customer_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    best, _ = chosen_by_hand(spark, folder)
    recent = {r.customer_id for r in orders.run_active_customers_30d(spark, folder).collect()}
    want = defaultdict(lambda: [0] * 5)
    for k, (*_, d) in best.items():
        phone = any(p.get("phoneNumber") is not None for p in d["customerPhone"] or [])
        email = any(e.get("email") is not None for e in d["customerEmail"] or [])
        segments = {((e.get("segment") or {}).get("storeId"), (e.get("segment") or {}).get("name")) for e in d["segmentCustomer"] or []}
        for s in segments:
            if None not in s:
                want[s] = [a + b for a, b in zip(want[s], [1, phone, email, phone or email, k in recent])]
    got = {(r[0], r[1]): list(r[2:]) for r in docs.run_segment_campaign_reach(spark, folder).collect()}
    assert got == dict(want) and got


def test_item_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    baskets = defaultdict(set)
    tests = {r.order_id for r in documents.run_ingest_order_documents(spark, folder).where("is_test").collect()}
    for r in documents.run_order_document_items(spark, folder).collect():
        if r.name is not None and r.order_id not in tests:
            baskets[r.order_id].add(r.name)
    single = Counter(n for b in baskets.values() for n in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    got = {(r.item_a, r.item_b): r for r in documents.run_items_bought_together(spark, folder).collect()}
    assert {k: r.orders for k, r in got.items()} == pairs
    for (a, b), r in got.items():
        assert abs(r.lift - r.orders * len(baskets) / single[a] / single[b]) < 1e-9
