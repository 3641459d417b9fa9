"""Gold tables published in releases, so that readers never see half a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators import facts
from clicklake.session import configure, fresh_folder
from clicklake.sources import releases, tables

#: The published tables and the column that each one's amounts are summed up from.
AMOUNTS = {"facts_events": "amount", "facts_purchases": "purchase_amount", "facts_user_sessions": "total_purchase_amount"}


def publish(spark: SparkSession, gold: dict[str, DataFrame], root: str) -> int:
    """Publish whole gold tables as a release of their own, and return its number."""
    release = releases.latest(spark, root) + 1
    written = {table: (releases.write(gold[table], root, table, release), amount) for table, amount in AMOUNTS.items()}
    releases.switch(spark, root, release, written)
    return release


def release_days(spark: SparkSession, silver: DataFrame, users: DataFrame, products: DataFrame, root: str, start, end) -> DataFrame:
    """Rebuild event dates ``start`` to ``end`` of all gold tables from silver, publish them and report what changed.

    Dates in the range hold what silver gives, even if that is nothing; others stay as published.
    A run that fails before the last step changes nothing for readers and can be repeated.
    """
    configure(spark)
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    release = releases.latest(spark, root) + 1
    days = F.col("event_date").between(F.lit(first), F.lit(last))
    events = releases.write(facts.facts_events(silver, users, products).where(days), root, "facts_events", release)
    derived = {"facts_events": events,
               "facts_purchases": releases.write(facts.facts_purchases(events), root, "facts_purchases", release),
               "facts_user_sessions": releases.write(facts.sessions(events), root, "facts_user_sessions", release)}
    releases.switch(spark, root, release, {table: (rows, AMOUNTS[table]) for table, rows in derived.items()}, days)
    return releases.changes(spark, root, release)


def gold_release(spark: SparkSession, root: str, start="2026-11-01", end="2026-11-30", out_root: str | None = None) -> DataFrame:
    """Publish a rebuilt range of days over the published gold tables and report rows and amounts before and after."""
    out = out_root or fresh_folder(spark, "releases")
    if releases.latest(configure(spark), out) == 0:
        publish(spark, {table: tables.gold_facts(spark, root, table) for table in AMOUNTS}, out)
    return release_days(spark, tables.silver_events(spark, root), tables.app_users(spark, root), tables.app_products(spark, root), out, start, end)
