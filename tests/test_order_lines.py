"""Baskets and message fields against plain Python over whole tables, and odd cases by hand."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clicklake.operators import cleaning, facts, order_lines
from clicklake.plans import table_queries
from clicklake.schemas import EVENT_COLUMNS
from clicklake.sources import message_profile, tables
from tests.rows import products, silver, silver_row


def _usable(items: str | None) -> dict[str, int]:
    try:
        lines = json.loads(items or "")
    except ValueError:
        return {}
    found = defaultdict(int)
    for line in lines if isinstance(lines, list) else []:
        if isinstance(line, dict) and isinstance(line.get("product_id"), str) and type(line.get("qty")) is int and line["qty"] > 0:
            found[line["product_id"]] += line["qty"]
    return dict(found)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_order_lines_equal_reading_each_basket(spark, folder, request):
    root = request.getfixturevalue(folder)
    prices = {r.product_id: r.price for r in tables.app_products(spark, root).collect()}
    wanted = {}
    for r in cleaning.earliest_delivery(tables.silver_events(spark, root).where("event_type = 'purchase'")).collect():
        lines = _usable(r["items"]) or {r.product_id: r.quantity}
        by_price = all((prices.get(p) or 0) > 0 for p in lines)
        weights = {p: (n or 0) * (float(prices[p]) if by_price else 1) for p, n in lines.items()}
        for p, n in lines.items():
            share = r.amount if len(lines) == 1 or r.amount is None else r.amount * weights[p] / sum(weights.values())
            wanted[r.event_id, p] = (n, prices.get(p), share)
    found = table_queries.facts_order_lines(spark, root).collect()
    assert len(found) == len(wanted)
    for r in found:
        quantity, price, share = wanted[r.purchase_event_id, r.product_id]
        assert (r.quantity, r.unit_price) == (quantity, price) and r.line_amount == (share if share is None else pytest.approx(share))


def test_odd_baskets(spark):
    baskets = {
        "two": '[{"product_id": "P_1", "qty": 1}, {"product_id": "P_2", "qty": 3}, {"product_id": "P_1", "qty": 2}]',
        "unpriced": '[{"product_id": "P_1", "qty": 1}, {"product_id": "P_x", "qty": 3}]',
        "ignored": '[{"product_id": 5, "qty": 1}, {"product_id": "P_2", "qty": "2"}, {"product_id": "P_2", "qty": 1.0}, {"qty": 1}, 7, null,'
                   ' {"product_id": "P_2", "qty": 0}, {"product_id": "P_2", "qty": 1, "qty": 4}]',
        "object": '{"product_id": "P_1", "qty": 1}', "broken": '[{"product_id": "P_1"', "empty": "[]", "none": None,
    }
    rows = [silver_row(event_id=name, event_type="purchase", items=items, product_id="P_own", quantity=None, amount=90.0) for name, items in baskets.items()]
    catalogue = products(spark, [{"product_id": "P_1"}, {"product_id": "P_2", "price": Decimal("20.00")}])
    found = order_lines.order_lines(facts.distinct_events(silver(spark, rows)), catalogue).collect()
    own = {(name, "P_own"): (None, 90.0) for name in ("object", "broken", "empty", "none")}
    assert {(r.purchase_event_id, r.product_id): (r.quantity, r.line_amount) for r in found} == own | {
        ("two", "P_1"): (3, 30.0), ("two", "P_2"): (3, 60.0), ("unpriced", "P_1"): (1, 22.5), ("unpriced", "P_x"): (3, 67.5), ("ignored", "P_2"): (4, 90.0)}


def _json_type(text: str) -> str:
    value = json.loads(text, parse_float=lambda _: 0.5)
    kinds = {str: "string", bool: "boolean", int: "integer", float: "number", dict: "object", list: "array", type(None): "null"}
    return kinds[type(value)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_field_profile_equals_reading_each_body(spark, folder, request):
    root = request.getfixturevalue(folder)
    wanted = defaultdict(list)
    for body, delivered in tables.event_messages(spark, root).select("body", F.unix_micros("delivered_at")).collect():
        try:
            fields = json.loads(body)
        except ValueError:
            fields = None
        if not isinstance(fields, dict):
            wanted[None, None].append(delivered)
            continue
        for name, value in fields.items():
            wanted[name, _json_type(json.dumps(value))].append(delivered)
    found = table_queries.message_field_profile(spark, root).withColumns({c: F.unix_micros(c) for c in ("first_delivered_at", "last_delivered_at")})
    assert {(r.field_name, r.json_type): tuple(r)[2:] for r in found.collect()} == {
        key: (None if key[0] is None else key[0] in EVENT_COLUMNS, len(times), min(times), max(times)) for key, times in wanted.items()}


def test_types_of_odd_values(spark):
    # Made-up bodies.
    bodies = ['{"a": 1, "b": 1.0, "c": 1e2, "d": -7, "e": 12345678901234567890123, "f": "1", " G ": null, "\\u00e9": [1], "h": {"a": 1}, "i": true}',
              '{"a": "x", "a": 2}', "{}", "[1]", '{"a": 1} x', ""]
    table = spark.createDataFrame([(body,) for body in bodies], "body string").withColumn("delivered_at", F.current_timestamp())
    found = {(r.field_name, r.json_type): r.messages for r in message_profile.field_profile(table).collect()}
    assert found == {("a", "integer"): 2, ("b", "number"): 1, ("c", "number"): 1, ("d", "integer"): 1, ("e", "integer"): 1, ("f", "string"): 1,
                     (" G ", "null"): 1, ("é", "array"): 1, ("h", "object"): 1, ("i", "boolean"): 1, (None, None): 3}
