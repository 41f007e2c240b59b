"""Order-document parsing, quarantine and flattening on made-up documents."""

from __future__ import annotations

import datetime as dt
import json

from clientela.plans import documents as docs


# Order documents, customer, phone and amounts below are made up for the test.
def body(oid, updated, status="CONCLUDED", amount=10.0, items=None, actions=None, city=None, is_test=False):
    d = {
        "id": oid, "createdAt": "2024-05-01T10:00:00.000Z", "updatedAt": updated, "status": status,
        "salesChannel": "WHATSAPP", "orderType": "DELIVERY" if city else "TAKEOUT", "isTest": is_test,
        "merchant": {"id": "0007", "name": "Loja"},
        "total": {"benefits": 0, "deliveryFee": 5, "orderAmount": amount, "subTotal": amount, "additionalFees": 0},
        "items": items if items is not None else [],
        "customer": {"id": "c1", "name": "Made Up", "phone": {"number": "5511900000000"}},
        "delivery": {"deliveryAddress": {"city": city}} if city else None,
        "payments": {"pending": 0, "prepaid": amount, "methods": [{"method": "CASH", "type": "OFFLINE", "value": amount, "currency": "BRL", "prepaid": False, "cash": {"changeFor": 50}}]},
        "actions": actions if actions is not None else [],
    }
    return json.dumps(d)


def landed(spark, bodies):
    base = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [(base + dt.timedelta(minutes=m), f"landing/{i}.json", b) for i, (m, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "received_at timestamp_ntz, source_file string, body string")


def test_quarantine_and_choice(spark):
    item = {"id": "i1", "externalCode": "0042", "index": 1, "name": "Pizza", "quantity": 2, "price": 10, "unitPrice": 10,
            "optionsPrice": 1.5, "totalPrice": 21.5, "options": [{"id": "o1", "externalCode": "007", "index": 0, "name": "Extra", "quantity": 1, "unitPrice": 1.5, "totalPrice": 1.5}]}
    actions = [{"status": "PLACED", "user": "system", "createdAt": "2024-05-01T10:00:00.000Z"},
               {"status": "CONCLUDED", "user": "u1", "createdAt": "2024-05-01T10:45:59.000Z"}]
    good_a1 = body("A", "2024-05-01T11:00:00.000Z", amount=10)
    good_a2 = body("A", "2024-05-01T12:00:00.000Z", amount=12, items=[item], actions=actions, city="Campinas")
    bad_type = body("B", "2024-05-01T11:00:00.000Z").replace('"total": {', '"total": "oops", "x": {', 1)
    bodies = [
        (0, good_a2), (1, good_a1), (2, good_a2),  # A: newest version landed twice
        (3, bad_type),
        (4, good_a1[:-20]),  # truncated
        (5, "[1, 2]"), (6, "null"), (7, ""),
        (8, body("C", "2024-05-01T11:00:00.000Z", amount=7, is_test=True)),
        (9, body("D", "2024-05-01T11:00:00.000Z").replace('"orderAmount": 10.0', '"orderAmount": "10"')),
    ]
    parsed = docs.parse_documents(landed(spark, bodies))
    q = docs.quarantine(parsed).collect()
    assert len(q) == 6
    table = {r.order_id: r for r in docs.document_table(docs.chosen_documents(parsed)).collect()}
    assert sorted(table) == ["A", "C"]
    a = table["A"]
    assert a.order_amount == 12.0 and a.deliveries == 3 and a.source_file == "landing/0.json"
    assert a.item_count == 1 and a.delivery_city == "Campinas" and a.merchant_id == "0007"
    assert table["C"].item_count == 0 and table["C"].delivery_city is None
    chosen = docs.chosen_documents(parsed)
    items = docs.document_items(chosen).collect()
    assert [(r.order_id, r.item_index, r.external_code, r.quantity, r.total_price, r.option_count) for r in items] == [
        ("A", 1, "0042", 2, 21.5, 1)
    ]
    opts = docs.document_item_options(chosen).collect()
    assert [(r.item_index, r.option_index, r.external_code) for r in opts] == [(1, 0, "007")]
    hist = sorted(docs.document_status_history(chosen).collect(), key=lambda r: r.step)
    assert [(r.step, r.minutes_since_previous) for r in hist] == [(1, None), (2, 45)]
    pays = docs.document_payments(chosen).collect()
    assert sorted((r.order_id, r.payment_no, r.change_for) for r in pays) == [("A", 1, 50.0), ("C", 1, 50.0)]
    sales = docs.item_sales(chosen).collect()
    assert [(r.name, r.orders, r.quantity, r.revenue) for r in sales] == [("Pizza", 1, 2, 21.5)]
    cities = docs.delivery_cities(docs.document_table(chosen)).collect()
    assert [(r.delivery_city, r.orders) for r in cities] == [("Campinas", 1)]


def test_quarantine_plus_good_is_everything(spark, data_root):
    parsed = docs.load_parsed(spark, f"{data_root}/odd")
    n = parsed.count()
    bad = docs.quarantine(parsed).count()
    good = parsed.where("well_formed").count()
    assert bad + good == n and bad > 0
    for r in docs.quarantine(parsed).collect():
        try:
            json.loads(r.body)
            ok = True
        except ValueError:
            ok = False
        assert not ok


def test_only_a_single_object_is_well_formed(spark):
    good = body("a", "2024-05-01T10:00:00Z")
    bodies = {
        good: True, f"\n\t{good} \n": True, good + good: False, f"{good},{good}": False, good + "}": False, f"{good} end": False,
        good.replace('"', "'"): False, good.replace('"orderAmount": 10.0', '"orderAmount": "NaN"'): False, f"[{good}]": False, "": False,
    }
    parsed = docs.parse_documents(landed(spark, [(0, b) for b in bodies])).select("body", "well_formed").collect()
    assert {r.body: r.well_formed for r in parsed} == bodies


def test_whole_numbers_may_be_written_with_a_point(spark):
    item = {"id": "i1", "index": 1.0, "name": "Pizza", "quantity": 2.0, "options": [{"id": "o1", "index": 0, "quantity": 3.0}]}
    half = {"id": "i2", "index": 2, "name": "Half", "quantity": 0.5}
    parsed = docs.parse_documents(landed(spark, [(0, body("A", "2024-05-01T11:00:00.000Z", items=[item, half]))]))
    assert docs.quarantine(parsed).count() == 0
    chosen = docs.chosen_documents(parsed)
    items = {r.item_id: r for r in docs.document_items(chosen).collect()}
    assert (items["i1"].item_index, items["i1"].quantity, items["i2"].quantity) == (1, 2, None)
    assert dict(docs.document_items(chosen).dtypes)["quantity"] == "bigint"
    assert [(r.item_index, r.option_index, r.quantity) for r in docs.document_item_options(chosen).collect()] == [(1, 0, 3)]
