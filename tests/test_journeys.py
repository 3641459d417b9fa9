"""Related products, credit for purchases, searches and cohorts: hand-worked cases and brute force over crowded sessions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clicklake.operators import facts, journeys
from tests.rows import products, silver, silver_row, ts, users


@pytest.mark.parametrize("crowd", [4, 256])
def test_related_products_equal_counting_all_pairs(spark, crowd):
    draw = random.Random(3)
    held = [(f"S_{s}", f"P_{draw.randrange(30):02d}") for s in range(40) for _ in range(draw.randrange(1, 8))]
    held += [("S_robot", f"P_{p:02d}") for p in range(30)] + [(None, "P_01"), ("S_1", None), ("S_alone", "P_only")]
    rows = [silver_row(event_id=f"e{i}", session_id=s, product_id=p) for i, (s, p) in enumerate([*held, *held[:20]])]
    baskets = {}
    for session, product in held:
        if session and product:
            baskets.setdefault(session, set()).add(product)
    alone, shared = Counter(p for b in baskets.values() for p in b), Counter()
    for basket in baskets.values():
        shared.update(itertools.permutations(basket, 2))
    wanted = set()
    for product in alone:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == product)[:10]
        wanted |= {(product, i + 1, b, -n, alone[product]) for i, (n, b) in enumerate(best)}
    found = journeys.related_products(silver(spark, rows), crowd=crowd).collect()
    assert {tuple(r)[:5] for r in found} == wanted and len(found) == len(wanted)
    assert all(r.session_share == pytest.approx(r.shared_sessions / r.product_sessions, abs=5.1e-5) for r in found)


def test_purchases_are_credited_to_the_last_cart_then_view(spark):
    def row(event_id, kind, time, product, session="S_1"):
        return silver_row(event_id=event_id, event_type=kind, event_time=f"2026-09-0{time}Z", product_id=product, session_id=session, amount=2.005)

    rows = [
        row("a", "add_to_cart", "1T10:00:00", "P_old"), row("b", "add_to_cart", "1T12:00:00", "P_1"), row("c", "product_view", "1T12:30:00", "P_2"),
        row("early", "purchase", "1T09:59:59", None), row("hours", "purchase", "2T15:00:00", None), row("own", "purchase", "1T13:00:00", "P_9"),
        # The same second counts, whatever the order of ids; the greatest id of that second wins.
        row("z1", "add_to_cart", "3T10:00:00", "P_3"), row("z2", "add_to_cart", "3T10:00:00", "P_4"), row("same", "purchase", "3T10:00:00", None),
        row("z3", "add_to_cart", "3T10:00:01", "P_5"), row("z4", "add_to_cart", "3T11:00:00", None), row("later", "purchase", "3T11:00:00", None),
        row("v", "product_view", "1T10:00:00", "P_2", "S_2"), row("search", "search", "1T10:01:00", "P_7", "S_2"),
        row("viewed", "purchase", "1T11:00:00", None, "S_2"), row("x", "add_to_cart", "1T10:00:00", "P_6", None),
        row("nowhere", "purchase", "1T11:00:00", None, None),
    ]
    events = facts.measured_events(silver(spark, rows))
    found = {r.purchase_event_id: r for r in journeys.purchase_attribution(events, products(spark, [{"product_id": "P_1"}])).collect()}
    assert {k: (r.attributed_product_id, r.source) for k, r in found.items()} == {
        "early": (None, "none"), "hours": ("P_1", "cart"), "own": ("P_9", "purchase"), "same": ("P_4", "cart"), "later": ("P_5", "cart"),
        "viewed": ("P_2", "view"), "nowhere": (None, "none")}
    assert found["hours"].product_category == "cat" and found["own"].product_category is None
    assert found["own"].purchase_amount == Decimal("2.01") and found["hours"].event_date == dt.date(2026, 9, 2)


def test_one_purchase_credits_every_earlier_search(spark):
    def row(event_id, kind, minute, term=None, session="S_1", **kw):
        return silver_row(event_id=event_id, event_type=kind, event_time=f"2026-09-01T10:{minute:02d}:00Z", search_term=term, session_id=session, **kw)

    rows = [row("1", "search", 1, " Blue　", results_count=0), row("2", "search", 2, "blue\n", results_count=3, user_id=None), row("3", "purchase", 3),
            row("4", "search", 3, "BLUE"), row("5", "add_to_cart", 2), row("6", "search", 1, "blue", None), row("7", "search", 1, " \xa0"),
            row("8", "search", 4, None), row("9", "search", 1, "bl ue", "S_9")]
    found = {r.phrase: tuple(r)[1:] for r in journeys.search_performance(facts.distinct_events(silver(spark, rows))).collect()}
    assert found == {"blue": (4, 1, 1, 1, 2, 50.0), None: (2, 1, 0, 1, 1, 50.0), "bl ue": (1, 1, 0, 0, 0, 0.0)}


def test_cohorts_count_months_from_signup(spark):
    people = users(spark, [{"user_id": "U_1", "created_at": ts("2026-09-30T23:59:59")}, {"user_id": "U_2", "created_at": ts("2026-09-01T00:00:00")},
                           {"user_id": "U_3", "created_at": ts("2025-12-31T10:00:00"), "is_active": False}])
    rows = [silver_row(event_id="a", user_id="U_1", event_time="2026-08-31T23:59:59Z"),
            silver_row(event_id="b", user_id="U_1", event_time="2026-10-01T00:00:00Z", event_type="purchase", amount=1.5),
            silver_row(event_id="c", user_id="U_1", event_time="2026-10-02T00:00:00Z", event_type="purchase", amount=None),
            silver_row(event_id="d", user_id="U_2", event_time="2026-10-03T00:00:00Z", amount=9.0),
            silver_row(event_id="e", user_id="U_3", event_time="2026-09-03T00:00:00Z"), silver_row(event_id="f", user_id=None),
            silver_row(event_id="g", user_id="U_unknown")]
    activity = journeys.monthly_user_activity(facts.measured_events(silver(spark, rows)))
    found = {(str(r[0]), r[1]): tuple(r)[2:] for r in journeys.signup_cohorts(activity, people).collect()}
    assert found == {("2026-09-01", -1): (2, 1, 0, Decimal(0), 50.0), ("2026-09-01", 1): (2, 2, 1, Decimal("1.5"), 100.0),
                     ("2025-12-01", 9): (1, 1, 0, Decimal(0), 100.0)}


def test_empty_tables_give_empty_results(spark):
    none = silver(spark, [])
    events, nobody, nothing = facts.measured_events(none), users(spark, []), products(spark, [])
    for found in (journeys.related_products(none), journeys.purchase_attribution(events, nothing), journeys.search_performance(events),
                  journeys.signup_cohorts(journeys.monthly_user_activity(events), nobody)):
        assert found.where(F.lit(True)).count() == 0
