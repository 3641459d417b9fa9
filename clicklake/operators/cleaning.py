"""Validation, late-event filing and deduplication: bronze to silver.

Silver keeps an event when its id is present (an empty id passes), its kind is
exactly one of the four known kinds, and its event time parses as an ISO-8601
instant.  Rows that fail are not dropped silently: ``quarantine`` returns them
with the first failing check.  Repeated deliveries collapse to the earliest
ingest, using a top-1-per-key window that Spark pre-limits on the map side, so
a key repeated millions of times never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.eventtime import event_date_of, event_hour_of, parse_event_time
from clicklake.schemas import EVENT_COLUMNS, VALID_EVENT_TYPES

REASONS = ("null_event_id", "bad_event_type", "bad_event_time")


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Add ``event_time_ts`` (parsed, UTC; null when invalid) and ``ingest_time_ts``."""
    return df.withColumns({"event_time_ts": parse_event_time("event_time"), "ingest_time_ts": F.col("ingest_time")})


def ingest_stamp(events: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``ingest_time`` from ``clock`` (default: the current timestamp) and the ingest date and hour."""
    stamp = F.current_timestamp() if clock is None else clock
    return events.withColumn("ingest_time", stamp).withColumns(
        {"event_date": F.to_date("ingest_time"), "event_hour": F.hour("ingest_time")})


def ensure_timestamps(df: DataFrame) -> DataFrame:
    """Derive ``event_time_ts`` and ``ingest_time_ts`` only where the frame lacks them."""
    missing = {}
    if "event_time_ts" not in df.columns:
        missing["event_time_ts"] = parse_event_time("event_time")
    if "ingest_time_ts" not in df.columns:
        missing["ingest_time_ts"] = F.col("ingest_time")
    return df.withColumns(missing) if missing else df


def failure_reason(event_time_ts: Column | None = None) -> Column:
    """The first failing validation check of a row, or null when it is valid."""
    ts = parse_event_time("event_time") if event_time_ts is None else event_time_ts
    return (
        F.when(F.col("event_id").isNull(), F.lit("null_event_id"))
        .when(~F.coalesce(F.col("event_type").isin(*VALID_EVENT_TYPES), F.lit(False)), F.lit("bad_event_type"))
        .when(ts.isNull(), F.lit("bad_event_time"))
    )


def valid_events(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass validation, with ``event_time_ts`` and ``ingest_time_ts`` added.

    All bronze columns are kept, so ``event_date``/``event_hour`` still describe
    ingest time; repeats stay.
    """
    return with_parsed_times(bronze).where(
        F.col("event_id").isNotNull()
        & F.coalesce(F.col("event_type").isin(*VALID_EVENT_TYPES), F.lit(False))
        & F.col("event_time_ts").isNotNull()
    )


def quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that fail validation, unchanged, with the first failing check as ``reason``."""
    return bronze.withColumn("reason", failure_reason()).where(F.col("reason").isNotNull())


def quarantine_reasons_daily(bronze: DataFrame) -> DataFrame:
    """Per ingest date and failure reason: quarantined rows and distinct non-null event ids among them."""
    bad = quarantine(bronze)
    return bad.groupBy("event_date", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_event_ids"))


def earliest_delivery(df: DataFrame, key: str = "event_id", *order: str) -> DataFrame:
    """One row per ``key``: the first by the columns in ``order`` (default: ``ingest_time``).

    Rows tied on them are copies, so any of them may be kept.  Spark plans this
    as a partial top-1 per key before the shuffle and a final one after it.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order or ("ingest_time",)])
    return df.withColumn("_delivery_rank", F.row_number().over(w)).where("_delivery_rank = 1").drop("_delivery_rank")


def with_event_partitions(df: DataFrame, ts: str = "event_time_ts") -> DataFrame:
    """Set ``event_date`` (date) and ``event_hour`` (int) to the UTC date and hour of ``ts``."""
    return df.withColumns({"event_date": event_date_of(ts), "event_hour": event_hour_of(ts)})


def to_silver_rows(valid: DataFrame) -> DataFrame:
    """Silver shape: the 22 fields, ingest time, parsed event time, event date and hour."""
    return with_event_partitions(valid).select(
        *EVENT_COLUMNS, "ingest_time", "event_time_ts", "event_date", "event_hour"
    )


def hour_start(date: dt.date | str, hour: int) -> dt.datetime:
    """The UTC instant at which hour ``hour`` of ``date`` begins."""
    day = dt.date.fromisoformat(str(date))
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=int(hour))


def ingest_hours_to_read(date, hour: int, policy: str = "reassign", max_lateness: int = 3) -> list[tuple[dt.date, int]]:
    """Bronze (ingest date, ingest hour) partitions that can hold events of event hour ``hour``.

    ``drop`` reads only the same hour; ``reassign`` reads from one hour before
    (clock skew) to ``max_lateness`` hours after, which may cross midnight.
    """
    if policy not in ("reassign", "drop"):
        raise ValueError(f"unknown late-event policy {policy!r}")
    start = hour_start(date, hour)
    offsets = [0] if policy == "drop" else range(-1, int(max_lateness) + 1)
    hours = [start + dt.timedelta(hours=o) for o in offsets]
    return [(h.date(), h.hour) for h in hours]


def ingest_partition_filter(partitions: list[tuple[dt.date, int]]) -> Column:
    """A predicate on bronze's partition columns selecting exactly ``partitions``."""
    cond = F.lit(False)
    for day, hr in partitions:
        cond = cond | ((F.col("event_date") == F.lit(day)) & (F.col("event_hour") == F.lit(hr)))
    return cond


def keep_event_hour(valid: DataFrame, date, hour: int, policy: str = "reassign", max_lateness: int = 3) -> DataFrame:
    """Valid rows whose event time lies in hour ``hour`` of ``date`` and whose ingest hour the policy accepts."""
    start = hour_start(date, hour)
    end = start + dt.timedelta(hours=1)
    ingest_hour = F.date_trunc("hour", F.col("ingest_time"))
    if policy == "drop":
        ingest_ok = ingest_hour == F.lit(start)
    elif policy == "reassign":
        lo = start - dt.timedelta(hours=1)
        hi = start + dt.timedelta(hours=int(max_lateness))
        ingest_ok = ingest_hour.between(F.lit(lo), F.lit(hi))
    else:
        raise ValueError(f"unknown late-event policy {policy!r}")
    return valid.where((F.col("event_time_ts") >= F.lit(start)) & (F.col("event_time_ts") < F.lit(end)) & ingest_ok)


def constraint_audit(silver: DataFrame) -> DataFrame:
    """Violations of the declared not-null and key rules, one row per check, in one pass.

    Counts run as one aggregate with no shuffle of the rows themselves except
    for the distinct count of ``event_id``.
    """
    all_required = ["event_id", "event_type", "event_time_ts", "ingest_time", "event_date", "event_hour",
                    "session_id", "user_id"]
    purchase_required = ["order_id", "user_id", "amount", "currency"]
    is_purchase = F.col("event_type") == "purchase"
    aggs = [F.count_if(F.col(c).isNull()).alias(f"all_{c}") for c in all_required]
    aggs += [F.count_if(is_purchase & F.col(c).isNull()).alias(f"purchase_{c}") for c in purchase_required]
    aggs += [F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_ids")]
    totals = silver.agg(*aggs)
    checks = [("all", "not_null", c, f"all_{c}") for c in all_required]
    checks += [("purchase", "not_null", c, f"purchase_{c}") for c in purchase_required]
    stack_args = ", ".join(f"'{s}', '{r}', '{c}', `{a}`" for s, r, c, a in checks)
    n = len(checks) + 1
    stacked = totals.selectExpr(
        f"stack({n}, {stack_args}, 'all', 'unique', 'event_id', `rows` - `distinct_ids`) "
        f"AS (scope, rule, column_name, violations)"
    )
    return stacked.select("scope", "rule", "column_name", F.col("violations").cast("bigint"))


def processing_latency(events: DataFrame) -> DataFrame:
    """Whole seconds from event time to ingest time per event; negative when ingest came first."""
    return events.select(
        "event_id",
        (F.unix_seconds("ingest_time") - F.unix_seconds("event_time_ts")).cast("bigint").alias(
            "processing_latency_seconds"
        ),
    )


def late_arrival_profile(valid_first: DataFrame) -> DataFrame:
    """Number of events per whole-hour gap between their event hour and ingest hour."""
    lag = (
        F.unix_seconds(F.date_trunc("hour", "ingest_time")) - F.unix_seconds(F.date_trunc("hour", "event_time_ts"))
    ) / 3600
    return valid_first.groupBy(lag.cast("bigint").alias("lag_hours")).agg(F.count(F.lit(1)).alias("events"))
