"""Monthly snapshots against a plain count over every customer's orders, and the forecast built on them."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from clientela.operators.models import load_model
from clientela.plans import orders, snapshots


def by_hand(rows):
    per_customer = defaultdict(list)
    for r in rows:
        if r.customer_id is not None and r.order_date is not None:
            per_customer[r.customer_id].append((r.order_date, r.order_amount))
    dates = [d for own in per_customer.values() for d, _ in own]
    starts = [datetime(y, m, 1) for y in range(2023, 2027) for m in range(1, 13)]
    starts = [s for s in starts if min(dates) < s and s + timedelta(30) <= max(dates)]
    out = {}
    for c, own in per_customer.items():
        for s in starts:
            past = [(d, a) for d, a in own if d < s]
            if past:
                amounts = [a for _, a in past if a is not None]
                out[s.date(), c] = (
                    len(past), sum(amounts), sum(amounts) / len(amounts) if amounts else None,
                    (s - max(d for d, _ in past)).days, sum(d >= s - timedelta(90) for d, _ in past),
                    int(any(s <= d < s + timedelta(30) for d, _ in own)),
                )
    return out


def check(current):
    got, want = snapshots.repurchase_snapshots(current).collect(), by_hand(current.collect())
    assert len(got) == len(want)
    for r in got:
        for value, expected in zip(tuple(r)[2:], want[r.snapshot, r.customer_id], strict=True):
            assert value == (expected if expected is None else pytest.approx(expected, rel=1e-9))


def test_snapshots_of_landed_orders(spark, data_root):
    for name in ("odd", "sf0.001"):
        check(orders.load_current_orders(spark, f"{data_root}/{name}"))


def test_orders_on_month_starts_and_long_gaps(spark):
    dates = ["2025-01-01 00:00:00", "2025-01-31 00:00:00", "2025-07-01 00:00:00", "2025-09-30 12:00:00"]
    rows = [("a", datetime.fromisoformat(d), a) for d, a in zip(dates, (1.0, None, 3.0, 4.0))] + [("b", datetime(2025, 3, 3), None), (None, datetime(2026, 1, 1), 1.0)]
    current = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, order_amount double")
    check(current)


def test_forecast_ranks_every_customer(spark, data_root, scratch_dir):
    current = orders.load_current_orders(spark, f"{data_root}/sf0.01")
    rows = snapshots.repurchase_snapshots(current)
    found = {r.metric: r.value for r in snapshots.train_forecast(rows, f"{scratch_dir}/model", num_trees=20).collect()}
    assert found["auc"] > 0.5 and found["top_decile_rate"] > found["base_rate"]
    scored = spark.read.parquet(f"{scratch_dir}/model-scored")
    assert found["test_rows"] == scored.count()

    tenths = snapshots.campaign_gains(scored).orderBy("decile").collect()
    assert [t.decile for t in tenths] == list(range(1, 11)) and tenths[-1].buyers_reached == 1.0
    assert sum(t.customers for t in tenths) == found["test_rows"] and tenths[0].lift > 1
    assert tenths[0].buyer_rate == pytest.approx(found["top_decile_rate"])

    ranked = snapshots.rank_next_buyers(load_model(f"{scratch_dir}/model"), snapshots.latest_snapshot(current)).collect()
    past = defaultdict(list)
    for r in current.where("customer_id is not null and order_date is not null").collect():
        past[r.customer_id].append(r)
    day = max(r.order_date for own in past.values() for r in own).replace(hour=0, minute=0, second=0) + timedelta(1)
    assert sorted(r.customer_id for r in ranked) == sorted(past)
    order = sorted(ranked, key=lambda r: (-r.probability, r.customer_id))
    assert [r.position for r in order] == list(range(1, len(past) + 1))
    for r in ranked:
        own = past[r.customer_id]
        amounts = [o.order_amount for o in own if o.order_amount is not None]
        assert (r.total_orders, r.recency_days) == (len(own), (day - max(o.order_date for o in own)).days)
        assert r.orders_90d == sum(o.order_date >= day - timedelta(90) for o in own)
        assert r.total_spent == pytest.approx(sum(amounts)) and (r.avg_order_value is None) == (not amounts)


def test_gains_of_few_customers(spark):
    rows = [("a", 0.9, 1.0), ("b", 0.5, 0.0), ("c", 0.5, 1.0)]
    got = snapshots.campaign_gains(spark.createDataFrame(rows, "customer_id string, propensity double, label double")).orderBy("decile").collect()
    assert [t.customers for t in got] == [0, 0, 0, 1, 0, 0, 1, 0, 0, 1]
    assert [t.buyer_rate_text for t in got if t.customers] == ["100.00%", "0.00%", "100.00%"]
    assert got[0].buyer_rate is None and got[0].buyers_reached == 0 and got[3].lift == pytest.approx(1.5)
    none = snapshots.campaign_gains(spark.createDataFrame([], "customer_id string, propensity double, label double")).collect()
    assert len(none) == 10 and all(t.buyers_reached is None for t in none)
