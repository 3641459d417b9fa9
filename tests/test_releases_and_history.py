"""Releases of gold, validity periods of attributes, and users over ranges of days."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklake.operators import dimensions, facts, history
from clicklake.plans import gold_releases, table_queries
from clicklake.sources import releases, tables
from tests.compare import duckdb_over
from tests.rows import products, silver, silver_row, ts, users


def _gold(spark, rows):
    events = facts.facts_events(silver(spark, rows), users(spark, [{"user_id": "U_1"}]), products(spark, []))
    return {"facts_events": events, "facts_purchases": facts.facts_purchases(events), "facts_user_sessions": facts.sessions(events)}


def test_readers_switch_after_the_last_write_and_other_days_stay(spark, scratch, monkeypatch):
    def day(event_id, date, **kw):
        return silver_row(event_id=event_id, event_time=f"2026-09-0{date}T10:00:00Z", **kw)

    gold = _gold(spark, [day("a", 1), day("b", 2), day("c", 3, event_type="purchase", amount=2.0), day("d", 4)])
    assert gold_releases.publish(spark, gold, scratch) == 1

    def held(table="facts_events"):
        return Counter(str(r.event_date) for r in releases.read(spark, scratch, table, gold[table].schema).collect())

    before = held()
    source = silver(spark, [day("x", 2), day("y", 2, event_type="purchase", amount=7.0), day("z", 4)]), users(spark, []), products(spark, [])
    with monkeypatch.context() as patch:
        patch.setattr(releases, "switch", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            gold_releases.release_days(spark, *source, scratch, "2026-09-02", "2026-09-03")
    assert held() == before and held("facts_purchases") == {"2026-09-03": 1}
    for _ in range(2):
        report = gold_releases.release_days(spark, *source, scratch, "2026-09-02", "2026-09-03")
        assert held() == {"2026-09-01": 1, "2026-09-02": 2, "2026-09-04": 1} and held("facts_purchases") == {"2026-09-02": 1}
        assert held("facts_user_sessions") == {"2026-09-01": 1, "2026-09-02": 1, "2026-09-04": 1}
    assert {(r.table_name, r.rows_before == r.rows_after, r.amount_before == r.amount_after) for r in report.where(
        "event_date = '2026-09-02'").collect()} == {(table, True, table != "nothing") for table in gold}


def test_periods_follow_what_facts_show_and_end_with_the_current_row(spark):
    shown = [("U_1", "01T10", "a", "PK"), ("U_1", "02T10", "b", "PK"), ("U_1", "02T12", "c", "IN"), ("U_1", "02T12", "d", "US"), ("U_1", "03T00", "e", "US"),
             ("U_1", "04T00", "f", None), ("U_2", "01T10", "g", "PK"), ("U_gone", "01T10", "h", "AE"), (None, "01T10", "i", "AE")]
    rows = spark.createDataFrame([(u, ts(f"2026-09-{t}:00:00"), e, c) for u, t, e, c in shown],
                                 "user_id string, event_timestamp timestamp, event_id string, user_country string")
    current = spark.createDataFrame([("U_1", "UK"), ("U_2", "PK"), ("U_3", "IN")], "user_id string, user_country string")
    periods = history.validity_periods(rows, current, "user_id", ["user_country"])
    after = dt.timedelta(microseconds=1)
    times = {"change": ts("2026-09-02T12:00:00"), "last": ts("2026-09-03T00:00:00") + after}
    utc = {name: time.timestamp() for name, time in times.items()}
    found = {(r.user_id, r.valid_from and r.valid_from.timestamp(), r.valid_until and r.valid_until.timestamp(), r.user_country) for r in periods.collect()}
    assert found == {("U_1", None, utc["change"], "PK"), ("U_1", utc["change"], utc["last"], "US"), ("U_1", utc["last"], None, "UK"),
                     ("U_2", None, None, "PK"), ("U_3", None, None, "IN"), ("U_gone", None, None, "AE")}
    asked = spark.createDataFrame([("U_1", times["change"] - after), ("U_1", times["change"]), ("U_1", times["last"] - after), ("U_1", times["last"]),
                                   ("U_x", times["last"]), (None, times["last"])], "user_id string, event_time_ts timestamp")
    got = history.enrich_as_of(asked, periods, "user_id").orderBy(F.col("user_id").desc(), "event_time_ts").collect()
    assert [r.user_country for r in got] == [None, "PK", "US", "US", "UK", None]


def test_events_are_not_compared_with_all_of_many_periods(spark):
    changes = history.MOST_COMPARED + 20
    start = F.timestamp_seconds(F.lit(1_788_000_000) + F.col("id") * 7200)
    shown = spark.range(changes).select(F.lit("P_1").alias("product_id"), start.alias("event_timestamp"), F.col("id").cast("string").alias("event_id"),
                                        (F.col("id") % 3).alias("product_price"))
    current = spark.createDataFrame([("P_1", 9), ("P_2", 8)], "product_id string, product_price bigint")
    periods = history.validity_periods(shown, current, "product_id", ["product_price"])
    asked = spark.range(-30, changes).select("id", F.lit("P_1").alias("product_id"), (start + F.expr("interval 1 hour")).alias("event_time_ts")).unionByName(
        spark.range(900, 902).select("id", F.when(F.col("id") == 900, "P_2").alias("product_id"), F.lit(ts("2026-09-01T00:00:00")).alias("event_time_ts")))
    got = history.enrich_as_of(asked, periods, "product_id", seen=asked)
    assert {r.id: r.product_price for r in got.collect()} == {
        **{i: max(i, 0) % 3 for i in range(-30, changes - 1)}, changes - 1: 9, 900: 8, 901: None}
    assert "valid_until" not in got.columns and got.count() == asked.count()
    own = history.enrich_as_of(asked, periods.localCheckpoint(), "product_id")
    assert "Join" not in own._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("key", ["user_id", "product_id"])
def test_periods_neither_overlap_nor_leave_gaps(spark, odd, key):
    current = (dimensions.user_attributes(tables.app_users(spark, odd)) if key == "user_id" else
               dimensions.product_attributes(tables.app_products(spark, odd)).drop("product_is_active"))
    periods = history.validity_periods(tables.gold_facts(spark, odd, "facts_events"), current, key, current.columns[1:]).select(
        key, "valid_from", "valid_until").toPandas().sort_values([key, "valid_from"], na_position="first")
    for _, own in periods.groupby(key):
        starts, ends = own["valid_from"].tolist(), own["valid_until"].tolist()
        assert own["valid_from"].isna().sum() == own["valid_until"].isna().sum() == 1 and starts[1:] == ends[:-1]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rolling_users_lie_within_two_percent(spark, folder, request):
    root = request.getfixturevalue(folder)
    exact = duckdb_over(root).sql("""WITH e AS (SELECT DISTINCT CAST(timezone('UTC', event_time_ts) AS DATE) AS day, user_id, event_type = 'purchase' AS bought
        FROM silver_events), days AS (SELECT DISTINCT day AS event_date FROM e)
        SELECT event_date, count(DISTINCT CASE WHEN day > event_date - 7 THEN user_id END), count(DISTINCT user_id),
               count(DISTINCT CASE WHEN day > event_date - 7 AND bought THEN user_id END), count(DISTINCT CASE WHEN bought THEN user_id END)
        FROM days JOIN e ON day BETWEEN event_date - 29 AND event_date GROUP BY event_date""").fetchall()
    found = {r.event_date: tuple(r)[1:] for r in table_queries.rolling_active_users(spark, root).collect()}
    assert len(found) == len(exact)
    for date, *counts in exact:
        assert found[date] == pytest.approx(counts, rel=0.02)
