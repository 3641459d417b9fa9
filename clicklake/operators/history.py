"""Validity periods of user and product attributes, and enrichment with the attributes of an event's time.

Dimensions hold only the current state.  Earlier attributes are recovered from facts, each of
which shows what held for its user and product at its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Up to so many periods of a key are compared one by one with each of its events.
MOST_COMPARED = 32


def validity_periods(shown: DataFrame, current: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per period of a key: ``key``, ``valid_from``, ``valid_until`` (exclusive) and the attributes.

    ``shown`` has ``key``, ``event_timestamp``, ``event_id`` and attributes per fact.  What a fact shows
    holds until the key's next fact, that of the first also before it (``valid_from`` null).  After the
    last fact the row of ``current`` holds, if there is one; the last period is open (``valid_until``
    null).  Of facts at one time the greatest event id counts; facts with null attributes only are ignored.

    Facts are first reduced to one span per key and state.  Only keys whose spans overlap, since a state
    came back, need their single facts: within each day these are reduced to the moments of change.
    """
    state = F.struct(*attributes)
    facts = shown.where(F.col(key).isNotNull()).dropna("all", subset=attributes).select(key, F.col("event_timestamp").alias("at"), "event_id", *attributes)
    before = Window.partitionBy(key).orderBy("at", "until").rowsBetween(Window.unboundedPreceding, -1)
    spans = facts.groupBy(key, *attributes).agg(F.min("at").alias("at"), F.max("at").alias("until")).withColumn(
        "overlaps", F.coalesce(F.max("until").over(before) >= F.col("at"), F.lit(False))).select(
        key, "at", state.alias("state"), F.max("until").over(Window.partitionBy(key)).alias("end"), F.max("overlaps").over(Window.partitionBy(key)).alias("mixed"))
    day = Window.partitionBy(key, F.to_date("at")).orderBy("at", "event_id")
    single = facts.join(spans.where("mixed").select(key).distinct(), key, "left_semi").select(key, "at", "event_id", state.alias("state"))
    last = single.withColumn("next", F.lead("at").over(day)).where("next is null or next > at")
    points = last.withColumn("previous", F.lag("state").over(day)).where("previous is null or not previous <=> state").select(key, "at", "state")
    ends = spans.select(key, (F.col("end") + F.expr("interval 1 microsecond")).alias("at")).distinct()
    now = current.select(key, state.alias("state")).join(ends, key, "left").select(key, "at", "state")
    whole = Window.partitionBy(key).orderBy(F.col("at").asc_nulls_first())
    changes = spans.where("not mixed").select(key, "at", "state").unionAll(points).unionAll(now).withColumns(
        {"previous": F.lag("state").over(whole), "place": F.row_number().over(whole)}).where("place = 1 or not previous <=> state")
    return changes.select(key, F.when(F.col("place") > 1, F.col("at")).alias("valid_from"), F.lead("at").over(whole).alias("valid_until"), "state.*")


def enrich_as_of(events: DataFrame, periods: DataFrame, key: str, at: str = "event_time_ts", seen: DataFrame | None = None) -> DataFrame:
    """Attach the attributes that held at each event's time; periods have no gaps, so each event stays once.

    While every key has few periods, a join compares an event with all of them.  Otherwise that would grow
    with events times periods, so events and starts of periods are sorted together within each day of a key.
    ``seen`` may name a table that holds the keys and times of all events and is cheaper to read again.
    """
    if periods.groupBy(key).count().where(F.col("count") > MOST_COMPARED).isEmpty():
        then = periods.withColumnRenamed(key, "_key")
        holds = (F.col(key) == F.col("_key")) & (F.col("valid_from").isNull() | (F.col(at) >= F.col("valid_from"))) & (
            F.col("valid_until").isNull() | (F.col(at) < F.col("valid_until")))
        return events.join(then, holds, "left").drop("_key", "valid_from", "valid_until")
    return _sorted_as_of(events, periods, key, at, events if seen is None else seen)


def _sorted_as_of(events: DataFrame, periods: DataFrame, key: str, at: str, seen: DataFrame) -> DataFrame:
    attributes = [c for c in periods.columns if c not in (key, "valid_from", "valid_until")]
    starts = periods.select(key, F.to_date("valid_from").alias("_day"), F.col("valid_from").alias("_at"), F.struct(*attributes).alias("_state"))
    # What a day of a key opens with: the last state that began on an earlier day.
    days = seen.where(F.col(key).isNotNull()).select(key, F.to_date(at).alias("_day")).distinct()
    closing = starts.groupBy(key, "_day").agg(F.max_by("_state", F.coalesce("_at", F.lit(0).cast("timestamp"))).alias("_state"))
    earlier = Window.partitionBy(key).orderBy(F.col("_day").asc_nulls_first())
    opening = days.withColumns({"_state": F.lit(None).cast(closing.schema["_state"].dataType), "_used": F.lit(True)}).unionByName(
        closing.withColumns({"_day": F.date_add("_day", 1), "_used": F.lit(False)})).withColumn(
        "_state", F.last("_state", ignorenulls=True).over(earlier)).where("_used and _state is not null").select(
        key, "_day", F.lit(None).cast("timestamp").alias("_at"), "_state")
    told = opening.unionByName(starts.where("_at is not null")).withColumn("_event", F.lit(False))
    so_far = Window.partitionBy(key, "_day").orderBy(F.col("_at").asc_nulls_first())
    rows = events.withColumns({"_day": F.to_date(at), "_at": F.col(at), "_event": F.lit(True)}).unionByName(told, allowMissingColumns=True)
    return rows.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where("_event").select(*events.columns, "_state.*")
