"""What happens within sessions and after signup: related products, credit for purchases, searches, retention.

Sessions of an automated account can hold a large share of all events.  None of these operators
brings a session's events together in one task unless they fall into the same hour; everything
that is carried over a longer time is one aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.numeric import half_up_ratio, percent_rate
from clicklake.operators.dimensions import enrich_products

MONEY_SUM = "decimal(22,2)"
#: Every character that Unicode counts as white space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def related_products(events: DataFrame, k: int = 10, crowd: int = 256) -> DataFrame:
    """The ``k`` products that most often share a session with each product.

    A session counts once for a pair of products, however often they occur in it.  The products of
    a session with more than ``crowd`` of them are dealt into parts; each pair of parts is a join
    key of its own, so that the pairs of one session spread over tasks.  Pairs are counted before
    they are shuffled.
    """
    held = events.where("session_id is not null and product_id is not null").select("session_id", "product_id").distinct()
    crowded = held.groupBy("session_id").count().where(F.col("count") > crowd).select(
        "session_id", F.ceil(F.col("count") / crowd).cast("int").alias("parts"))
    dealt = held.join(crowded, "session_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    one = dealt.select("session_id", "product_id", F.col("part").alias("row"), every_part.alias("column"))
    other = dealt.select("session_id", F.col("product_id").alias("related_product_id"), F.col("part").alias("column"), every_part.alias("row"))
    pairs = one.join(other, ["session_id", "row", "column"]).where("product_id < related_product_id").groupBy(
        "product_id", "related_product_id").agg(F.count("*").alias("shared_sessions"))
    both = F.array(F.struct("product_id", "related_product_id"),
                   F.struct(F.col("related_product_id").alias("product_id"), F.col("product_id").alias("related_product_id")))
    ways = pairs.select("shared_sessions", F.inline(both))
    order = Window.partitionBy("product_id").orderBy(F.col("shared_sessions").desc(), "related_product_id")
    best = ways.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    sessions = held.groupBy("product_id").agg(F.count("*").alias("product_sessions"))
    return best.join(sessions, "product_id").select(
        "product_id", "position", "related_product_id", "shared_sessions", "product_sessions",
        half_up_ratio("shared_sessions", "product_sessions", 4).cast("double").alias("session_share"))


def purchase_attribution(events: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase with the product it is credited to.

    That is its own product, else the one last added to the cart in its session, else the one last
    viewed there, at the purchase's time at the latest; of several at one time the greatest event
    id counts.  ``events`` are distinct events with a decimal ``amount``.  The search within an
    hour is a window over the session's events of that hour; what earlier hours had is one row each.
    """
    is_purchase = F.col("event_type") == "purchase"
    shown = F.col("event_type").isin("add_to_cart", "product_view") & F.col("product_id").isNotNull() & F.col("session_id").isNotNull()
    rows = events.where(is_purchase | shown).select(
        "event_id", "event_type", "event_time_ts", "event_date", "session_id", "product_id", "amount",
        F.date_trunc("hour", "event_time_ts").alias("_hour"), F.when(F.col("session_id").isNull(), F.col("event_id")).alias("_alone"))
    seen = F.struct("event_time_ts", "event_id", "product_id")
    kinds = {"_cart": "add_to_cart", "_view": "product_view"}
    last = {name: F.max(F.when(F.col("event_type") == kind, seen)) for name, kind in kinds.items()}
    hours = rows.where("session_id is not null").groupBy("session_id", "_hour").agg(*[c.alias(name) for name, c in last.items()])
    before = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("session_id", "_hour", *[F.max(name).over(before).alias(f"{name}_before") for name in kinds])
    so_far = Window.partitionBy("session_id", "_alone", "_hour").orderBy("event_time_ts").rangeBetween(Window.unboundedPreceding, 0)
    found = rows.select("*", *[c.over(so_far).alias(name) for name, c in last.items()]).where(is_purchase)
    told = found.join(carried, ["session_id", "_hour"], "left")
    cart, view = (F.coalesce(F.col(name), F.col(f"{name}_before"))["product_id"] for name in kinds)
    own = F.col("product_id")
    source = F.when(own.isNotNull(), "purchase").when(cart.isNotNull(), "cart").when(view.isNotNull(), "view").otherwise("none")
    credited = told.withColumns({"source": source, "product_id": F.coalesce(own, cart, view)})
    return enrich_products(credited, products, ["product_category", "product_brand"]).select(
        F.col("event_id").alias("purchase_event_id"), "event_date", "session_id", F.col("product_id").alias("attributed_product_id"),
        "source", "product_category", "product_brand", F.col("amount").alias("purchase_amount"))


def search_performance(events: DataFrame) -> DataFrame:
    """Per search phrase: uses, users, searches without results, and searches followed by a cart add or purchase.

    Phrases are compared in lower case without white space at their ends; blank ones are null.  A
    search is followed by a purchase if its session's last purchase is later, so each session
    needs only the times of its last cart add and last purchase.
    """
    kind = F.col("event_type")
    last = events.where("session_id is not null and event_type in ('add_to_cart', 'purchase')").groupBy("session_id").agg(
        *[F.max(F.when(kind == of, F.col("event_time_ts"))).alias(name) for name, of in (("_cart", "add_to_cart"), ("_bought", "purchase"))])
    phrase = F.trim(F.lower("search_term"), F.lit(WHITE_SPACE))
    searches = events.where(kind == "search").select(
        F.when(phrase != "", phrase).alias("phrase"), "user_id", "session_id", "event_time_ts", "results_count").join(last, "session_id", "left")
    per_user = searches.groupBy("phrase", "user_id").agg(
        F.count("*").alias("searches"), F.count_if(F.col("results_count") == 0).alias("zero_result_searches"),
        F.count_if(F.col("_cart") > F.col("event_time_ts")).alias("led_to_cart"),
        F.count_if(F.col("_bought") > F.col("event_time_ts")).alias("led_to_purchase"))
    sums = [F.sum(c).alias(c) for c in ("searches", "zero_result_searches", "led_to_cart", "led_to_purchase")]
    return per_user.groupBy("phrase").agg(F.count("user_id").alias("users"), *sums).select(
        "phrase", "searches", "users", "zero_result_searches", "led_to_cart", "led_to_purchase",
        percent_rate("led_to_purchase", "searches").alias("purchase_rate"))


def monthly_user_activity(events: DataFrame) -> DataFrame:
    """One row per user and month with events: whether the user bought, and for how much."""
    bought = F.col("event_type") == "purchase"
    return events.where("user_id is not null").groupBy("user_id", F.trunc("event_date", "month").alias("month")).agg(
        (F.count_if(bought) > 0).alias("bought"), F.sum(F.when(bought, F.col("amount"))).alias("revenue"))


def signup_cohorts(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Per signup month and months since: users of the cohort, active ones, buyers, revenue and retention rate.

    ``activity`` comes from ``monthly_user_activity``.  Months before signup count as negative.
    """
    cohorts = users.select("user_id", F.trunc(F.to_date("created_at"), "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    months = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    seen = activity.join(cohorts, "user_id").groupBy("cohort_month", months.cast("int").alias("months_since_signup")).agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    return seen.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_signup", "cohort_users", "active_users", "buyers", "revenue",
        percent_rate("active_users", "cohort_users").alias("retention_rate"))
