"""Reference SQL for the table-level queries, in DuckDB's dialect.

Each constant states, over the source tables registered as views under their
own names, what the matching function in ``table_queries`` returns with its
default parameters.  The tests run both and compare.  Rounded figures use exact
integer arithmetic (half-up on cents or hundredths), so the two engines agree
to the last digit; times are taken in UTC explicitly.
"""

from __future__ import annotations

# Accepted event_time shape: date, 'T', time with optional seconds and fraction, Z or +/-HH:MM.
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})'"
_KINDS = "('product_view', 'add_to_cart', 'purchase', 'search')"
_FIELDS = (
    "event_id, event_type, event_time, user_id, session_id, ingest_source, device_type, ip, user_agent, country, "
    "city, product_id, quantity, cart_value, cart_item_count, order_id, amount, currency, payment_method, items, "
    "search_term, results_count"
)
_BRONZE = _FIELDS + ", ingest_time, event_date, event_hour"
_SILVER = _FIELDS + ", ingest_time, event_time_ts, ingest_time_ts, event_date, event_hour"


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def _utc_hour(ts: str) -> str:
    return f"CAST(hour(timezone('UTC', {ts})) AS INTEGER)"


def _rate(a: str, b: str) -> str:
    """100 * a / b half-up to 2 places (a >= 0), null when b = 0."""
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE ((20000 * ({a}) + ({b})) // (2 * ({b}))) / 100.0 END)"


def _cents_mean(total: str, n: str) -> str:
    """A decimal total divided by n, half-up to cents, as a double; null when n = 0."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({n}) = 0 OR ({total}) IS NULL THEN NULL "
            f"ELSE (CASE WHEN {cents} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({cents}) + ({n})) // (2 * ({n}))) / 100.0 END)")


def _cents_mean_int(total_cents: str, n: str) -> str:
    """Integer cents mean half-up, as integer cents (for averaging rounded averages)."""
    return (f"(CASE WHEN ({n}) = 0 THEN NULL ELSE (CASE WHEN {total_cents} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({total_cents}) + ({n})) // (2 * ({n}))) END)")


def _mean(total: str, n: str) -> str:
    return f"(CASE WHEN ({n}) = 0 THEN NULL ELSE CAST({total} AS DOUBLE) / ({n}) END)"


_AS_OF = f"(SELECT max({_utc_date('event_time_ts')}) FROM silver_events)"

# Distinct silver events (earliest ingest per event_id), re-keyed on UTC event date and hour.
_DISTINCT = f"""distinct_events AS (
    SELECT * EXCLUDE (event_date, event_hour),
           {_utc_date('event_time_ts')} AS event_date,
           {_utc_hour('event_time_ts')} AS event_hour,
           CAST(amount AS DECIMAL(12, 2)) AS amount_dec
    FROM silver_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
)"""

_ENRICHED = f"""{_DISTINCT},
enriched AS (
    SELECT d.*, u.country AS user_country, u.city AS user_city, u.signup_channel AS user_signup_channel,
           u.device_preference AS user_device_preference, u.created_at AS user_created_at,
           u.is_active AS user_is_active, p.category AS product_category, p.brand AS product_brand,
           p.price AS product_price, p.currency AS product_currency,
           p.inventory_status AS product_inventory_status, p.is_active AS product_is_active
    FROM distinct_events d
    LEFT JOIN app_users u ON d.user_id = u.user_id
    LEFT JOIN app_products p ON d.product_id = p.product_id
)"""

_FACTS_EVENTS_SELECT = """event_id, event_type, event_time_ts AS event_timestamp, ingest_time AS ingest_timestamp,
    event_date, event_hour, user_id, user_country, user_city, user_signup_channel, user_device_preference,
    user_created_at, user_is_active, product_id, product_category, product_brand, product_price, product_currency,
    product_inventory_status, session_id, device_type, ip, country, city, quantity,
    CAST(cart_value AS DECIMAL(10, 2)) AS cart_value, cart_item_count, order_id, amount_dec AS amount, currency,
    payment_method, search_term, results_count,
    CAST(epoch_us(ingest_time) // 1000000 - epoch_us(event_time_ts) // 1000000 AS INTEGER)
        AS processing_latency_seconds"""

_PURCHASES = f"""{_ENRICHED},
purchases AS (
    SELECT event_id AS purchase_event_id, event_date, event_hour, event_time_ts AS purchase_timestamp, order_id,
           user_id, user_signup_channel, user_country, product_id, product_category, product_brand,
           amount_dec AS purchase_amount, currency, payment_method, session_id, device_type,
           user_device_preference, event_date AS purchase_date, event_hour AS purchase_hour
    FROM enriched WHERE event_type = 'purchase'
)"""

_SESSION_MEASURES = """count(*)::BIGINT AS event_count,
    count(DISTINCT product_id)::BIGINT AS unique_products_viewed,
    count_if(event_type = 'product_view')::BIGINT AS product_views,
    count_if(event_type = 'add_to_cart')::BIGINT AS add_to_cart_count,
    count_if(event_type = 'purchase')::BIGINT AS purchase_count,
    max(amount_dec) AS max_purchase_amount,
    CAST(sum(amount_dec) AS DECIMAL(12, 2)) AS total_purchase_amount,
    min(event_time_ts) AS session_start_time,
    max(event_time_ts) AS session_end_time"""

_SESSION_EVENTS = f"""{_DISTINCT},
session_events AS (
    SELECT d.*, u.signup_channel AS user_signup_channel, u.country AS user_country
    FROM distinct_events d LEFT JOIN app_users u ON d.user_id = u.user_id
)"""

_SESSIONS = f"""{_SESSION_EVENTS},
session_groups AS (
    SELECT event_date, session_id, user_id,
           first(event_hour ORDER BY event_time_ts, event_id) AS event_hour,
           first(user_signup_channel ORDER BY event_time_ts, event_id) AS user_signup_channel,
           first(user_country ORDER BY event_time_ts, event_id) AS user_country,
           first(device_type ORDER BY event_time_ts, event_id) AS device_type,
           {_SESSION_MEASURES}
    FROM session_events GROUP BY event_date, session_id, user_id
),
sessions AS (
    SELECT *,
           CAST(((200 * (epoch_us(session_end_time) // 1000000 - epoch_us(session_start_time) // 1000000) + 60)
                 // 120) / 100.0 AS DECIMAL(10, 2)) AS session_duration_minutes,
           (200 * (epoch_us(session_end_time) // 1000000 - epoch_us(session_start_time) // 1000000) + 60)
                 // 120 AS duration_hundredths,
           CAST(((20000 * purchase_count + event_count) // (2 * event_count)) / 10000.0 AS DECIMAL(5, 4))
                AS conversion_rate
    FROM session_groups
)"""

_HISTORY = f"""{_PURCHASES},
history_groups AS (
    SELECT user_id, any_value(user_country) AS user_country, any_value(user_signup_channel) AS user_signup_channel,
           count(*) AS total_purchases, sum(purchase_amount) AS spent, count(purchase_amount) AS n_amounts,
           max(event_date) AS last_purchase_date, count(DISTINCT product_category) AS categories_purchased
    FROM purchases GROUP BY user_id
),
history AS (
    SELECT user_id, user_country, user_signup_channel, total_purchases::BIGINT AS total_purchases,
           CAST(spent AS DECIMAL(22, 2)) AS total_spent,
           {_cents_mean('spent', 'n_amounts')} AS avg_order_value,
           last_purchase_date, categories_purchased::BIGINT AS categories_purchased,
           {_cents_mean_int('CAST(spent * 100 AS HUGEINT)', 'n_amounts')} AS aov_cents
    FROM history_groups
)"""

_PERFORMANCE = f"""{_DISTINCT},
performance_groups AS (
    SELECT product_id,
           count(DISTINCT CASE WHEN event_type = 'product_view' THEN user_id END) AS unique_viewers,
           count_if(event_type = 'product_view') AS total_views,
           count_if(event_type = 'add_to_cart') AS total_add_to_cart,
           count_if(event_type = 'purchase') AS total_purchases,
           coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount_dec END), 0) AS total_revenue
    FROM distinct_events WHERE product_id IS NOT NULL GROUP BY product_id
),
performance AS (
    SELECT g.product_id, p.category AS product_category, p.brand AS product_brand,
           unique_viewers::BIGINT AS unique_viewers, total_views::BIGINT AS total_views,
           total_add_to_cart::BIGINT AS total_add_to_cart, total_purchases::BIGINT AS total_purchases,
           CAST(total_revenue AS DECIMAL(22, 2)) AS total_revenue
    FROM performance_groups g LEFT JOIN app_products p ON g.product_id = p.product_id
)"""

_CHANNEL_PERF = f"""{_SESSION_EVENTS},
channel_perf AS (
    SELECT event_date, user_signup_channel,
           count(DISTINCT session_id)::BIGINT AS total_sessions,
           count(DISTINCT user_id)::BIGINT AS unique_users,
           count(*)::BIGINT AS total_events,
           CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount_dec END), 0) AS DECIMAL(22, 2))
               AS total_revenue,
           count_if(event_type = 'purchase')::BIGINT AS purchase_count
    FROM session_events GROUP BY event_date, user_signup_channel
)"""

# Bronze with parsed event time; validity as in silver.
_BRONZE_PARSED = f"""parsed AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, {_ISO}) THEN try_cast(event_time AS TIMESTAMPTZ) END
              AS event_time_ts
    FROM bronze_events
),
valid AS (
    SELECT * FROM parsed
    WHERE event_id IS NOT NULL AND event_type IN {_KINDS} AND event_time_ts IS NOT NULL
)"""


VALID_EVENTS_SQL = f"""WITH {_BRONZE_PARSED}
SELECT {_BRONZE}, event_time_ts, ingest_time AS ingest_time_ts FROM valid"""

INVALID_EVENT_QUARANTINE_SQL = f"""WITH {_BRONZE_PARSED}
SELECT {_BRONZE},
       CASE WHEN event_id IS NULL THEN 'null_event_id'
            WHEN event_type IS NULL OR event_type NOT IN {_KINDS} THEN 'bad_event_type'
            ELSE 'bad_event_time' END AS reason
FROM parsed
WHERE event_id IS NULL OR event_type IS NULL OR event_type NOT IN {_KINDS} OR event_time_ts IS NULL"""

QUARANTINE_REASONS_DAILY_SQL = f"""WITH {_BRONZE_PARSED},
bad AS (
    SELECT event_date, event_id,
           CASE WHEN event_id IS NULL THEN 'null_event_id'
                WHEN event_type IS NULL OR event_type NOT IN {_KINDS} THEN 'bad_event_type'
                WHEN event_time_ts IS NULL THEN 'bad_event_time' END AS reason
    FROM parsed
)
SELECT event_date, reason, count(*)::BIGINT AS rows, count(DISTINCT event_id)::BIGINT AS distinct_event_ids
FROM bad WHERE reason IS NOT NULL GROUP BY event_date, reason"""

DEDUP_EVENTS_SQL = f"""SELECT {_SILVER} FROM silver_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1"""

CONSTRAINT_AUDIT_SQL = """WITH t AS (
    SELECT count_if(event_id IS NULL) AS a_event_id, count_if(event_type IS NULL) AS a_event_type,
           count_if(event_time_ts IS NULL) AS a_event_time_ts, count_if(ingest_time IS NULL) AS a_ingest_time,
           count_if(event_date IS NULL) AS a_event_date, count_if(event_hour IS NULL) AS a_event_hour,
           count_if(session_id IS NULL) AS a_session_id, count_if(user_id IS NULL) AS a_user_id,
           count_if(event_type = 'purchase' AND order_id IS NULL) AS p_order_id,
           count_if(event_type = 'purchase' AND user_id IS NULL) AS p_user_id,
           count_if(event_type = 'purchase' AND amount IS NULL) AS p_amount,
           count_if(event_type = 'purchase' AND currency IS NULL) AS p_currency,
           count(*) - count(DISTINCT event_id) AS u_event_id
    FROM silver_events
)
SELECT scope, rule, column_name, CAST(violations AS BIGINT) AS violations FROM t,
LATERAL (VALUES
    ('all', 'not_null', 'event_id', a_event_id), ('all', 'not_null', 'event_type', a_event_type),
    ('all', 'not_null', 'event_time_ts', a_event_time_ts), ('all', 'not_null', 'ingest_time', a_ingest_time),
    ('all', 'not_null', 'event_date', a_event_date), ('all', 'not_null', 'event_hour', a_event_hour),
    ('all', 'not_null', 'session_id', a_session_id), ('all', 'not_null', 'user_id', a_user_id),
    ('purchase', 'not_null', 'order_id', p_order_id), ('purchase', 'not_null', 'user_id', p_user_id),
    ('purchase', 'not_null', 'amount', p_amount), ('purchase', 'not_null', 'currency', p_currency),
    ('all', 'unique', 'event_id', u_event_id)
) v(scope, rule, column_name, violations)"""

PROCESSING_LATENCY_SQL = f"""WITH {_DISTINCT}
SELECT event_id,
       CAST(epoch_us(ingest_time) // 1000000 - epoch_us(event_time_ts) // 1000000 AS BIGINT)
           AS processing_latency_seconds
FROM distinct_events"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {_BRONZE_PARSED},
first_ingest AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
)
SELECT CAST((epoch_us(date_trunc('hour', timezone('UTC', ingest_time)))
             - epoch_us(date_trunc('hour', timezone('UTC', event_time_ts)))) // 3600000000 AS BIGINT) AS lag_hours,
       count(*)::BIGINT AS events
FROM first_ingest GROUP BY 1"""

SILVER_SCAN_SQL = f"""SELECT {_SILVER} FROM silver_events
WHERE CAST(event_date AS DATE) = (SELECT max(CAST(event_date AS DATE)) FROM silver_events)"""

BRONZE_HOUR_SCAN_SQL = f"""WITH latest AS (
    SELECT event_date AS d, event_hour AS h FROM bronze_events ORDER BY event_date DESC, event_hour DESC LIMIT 1
)
SELECT {_BRONZE} FROM bronze_events, latest WHERE event_date = d AND event_hour = h"""

ENRICH_EVENTS_SQL = f"""WITH {_ENRICHED}
SELECT {_FIELDS}, ingest_time, event_time_ts, event_date, event_hour, user_country, user_city, user_signup_channel,
       user_device_preference, user_created_at, user_is_active, product_category, product_brand, product_price,
       product_currency, product_inventory_status, product_is_active
FROM enriched"""

ORPHAN_DIMENSION_KEYS_SQL = f"""WITH {_DISTINCT}
SELECT 'user' AS dimension, user_id AS key_value, count(*)::BIGINT AS events, min(event_time_ts) AS first_seen
FROM distinct_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)
GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*)::BIGINT, min(event_time_ts)
FROM distinct_events WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM app_products)
GROUP BY product_id"""

ACTIVE_KEYS_SQL = """(SELECT 'user' AS dimension, user_id AS key_value FROM app_users WHERE is_active
  ORDER BY user_id COLLATE "binary" LIMIT 500)
UNION ALL
(SELECT 'product', product_id FROM app_products WHERE is_active ORDER BY product_id COLLATE "binary" LIMIT 500)"""

FACTS_EVENTS_SQL = f"""WITH {_ENRICHED}
SELECT {_FACTS_EVENTS_SELECT} FROM enriched"""

FACTS_PURCHASES_SQL = f"""WITH {_PURCHASES}
SELECT * FROM purchases"""

FACTS_USER_SESSIONS_HOURLY_SQL = f"""WITH {_SESSION_EVENTS}
SELECT event_date, event_hour, session_id, user_id, user_signup_channel, user_country, device_type,
       {_SESSION_MEASURES}
FROM session_events
GROUP BY event_date, event_hour, session_id, user_id, user_signup_channel, user_country, device_type"""

FACTS_USER_SESSIONS_SQL = f"""WITH {_SESSIONS}
SELECT event_date, session_id, user_id, event_hour, user_signup_channel, user_country, device_type, event_count,
       unique_products_viewed, product_views, add_to_cart_count, purchase_count, max_purchase_amount,
       total_purchase_amount, session_start_time, session_end_time, session_duration_minutes, conversion_rate
FROM sessions"""

SESSION_GRAIN_AUDIT_SQL = f"""WITH {_SESSION_EVENTS},
per_session AS (
    SELECT event_date, session_id, user_id,
           count(DISTINCT (event_hour, device_type)) AS hourly_rows,
           count(DISTINCT event_hour) AS hours,
           count(DISTINCT device_type) + max(CASE WHEN device_type IS NULL THEN 1 ELSE 0 END) AS devices
    FROM session_events GROUP BY event_date, session_id, user_id
)
SELECT event_date, count(*)::BIGINT AS sessions, sum(hourly_rows)::BIGINT AS hourly_rows,
       count_if(hours > 1)::BIGINT AS multi_hour_sessions, count_if(devices > 1)::BIGINT AS multi_device_sessions
FROM per_session GROUP BY event_date"""

DAILY_REVENUE_RECONCILIATION_SQL = f"""WITH {_SESSIONS},
ev AS (SELECT event_date, coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount_dec END), 0) AS r
       FROM distinct_events GROUP BY event_date),
pu AS (SELECT event_date, sum(amount_dec) AS r FROM distinct_events WHERE event_type = 'purchase'
       GROUP BY event_date),
se AS (SELECT event_date, sum(total_purchase_amount) AS r FROM sessions GROUP BY event_date)
SELECT ev.event_date, CAST(ev.r AS DECIMAL(22, 2)) AS events_revenue,
       CAST(coalesce(pu.r, 0) AS DECIMAL(22, 2)) AS purchases_revenue,
       CAST(coalesce(se.r, 0) AS DECIMAL(22, 2)) AS sessions_revenue,
       (ev.r = coalesce(pu.r, 0) AND coalesce(pu.r, 0) = coalesce(se.r, 0)) AS agree
FROM ev LEFT JOIN pu ON ev.event_date = pu.event_date LEFT JOIN se ON ev.event_date = se.event_date"""

USER_PURCHASE_HISTORY_SQL = f"""WITH {_HISTORY}
SELECT user_id, user_country, user_signup_channel, total_purchases, total_spent, avg_order_value,
       last_purchase_date, categories_purchased
FROM history"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {_PERFORMANCE}
SELECT * FROM performance"""

CHANNEL_PERFORMANCE_SQL = f"""WITH {_CHANNEL_PERF}
SELECT * FROM channel_perf"""

REVENUE_BY_CATEGORY_BRAND_SQL = f"""WITH {_PURCHASES}
SELECT product_category, product_brand, count(*)::BIGINT AS purchase_count,
       CAST(sum(purchase_amount) AS DECIMAL(22, 2)) AS total_revenue,
       {_mean('sum(purchase_amount)', 'count(purchase_amount)')} AS avg_order_value,
       count(DISTINCT user_id)::BIGINT AS unique_customers
FROM purchases WHERE event_date >= {_AS_OF} - 30
GROUP BY product_category, product_brand
ORDER BY total_revenue DESC NULLS LAST"""

DAILY_REVENUE_SQL = f"""WITH {_DISTINCT}
SELECT event_date, CAST(sum(amount_dec) AS DECIMAL(22, 2)) AS daily_revenue, count(*)::BIGINT AS purchase_count,
       count(DISTINCT user_id)::BIGINT AS unique_purchasers,
       {_mean('sum(amount_dec)', 'count(*)')} AS avg_order_value
FROM distinct_events WHERE event_type = 'purchase' AND event_date >= {_AS_OF} - 90
GROUP BY event_date ORDER BY event_date DESC"""

TOP_PRODUCTS_SQL = f"""WITH {_DISTINCT},
g AS (
    SELECT product_id, count(*) AS purchase_count, sum(amount_dec) AS total_revenue, count(amount_dec) AS n
    FROM distinct_events WHERE event_type = 'purchase' AND event_date >= {_AS_OF} - 30 GROUP BY product_id
)
SELECT g.product_id, p.category AS product_category, p.brand AS product_brand,
       purchase_count::BIGINT AS purchase_count, CAST(total_revenue AS DECIMAL(22, 2)) AS total_revenue,
       {_mean('total_revenue', 'n')} AS avg_order_value
FROM g LEFT JOIN app_products p ON g.product_id = p.product_id
ORDER BY g.total_revenue DESC NULLS LAST, g.product_id ASC NULLS LAST LIMIT 10"""

CHANNEL_FUNNEL_SQL = f"""WITH {_SESSION_EVENTS},
f AS (
    SELECT user_signup_channel, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT CASE WHEN event_type = 'product_view' THEN user_id END) AS viewed_products,
           count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN user_id END) AS added_to_cart,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS made_purchase
    FROM session_events WHERE event_date >= {_AS_OF} - 30 GROUP BY user_signup_channel
)
SELECT user_signup_channel, unique_users::BIGINT AS unique_users, viewed_products::BIGINT AS viewed_products,
       added_to_cart::BIGINT AS added_to_cart, made_purchase::BIGINT AS made_purchase,
       {_rate('added_to_cart', 'viewed_products')} AS view_to_cart_rate,
       {_rate('made_purchase', 'added_to_cart')} AS cart_to_purchase_rate
FROM f ORDER BY unique_users DESC"""

SESSION_CONVERSION_SQL = f"""WITH {_SESSIONS},
g AS (
    SELECT event_date, count(*) AS total_sessions, count_if(purchase_count > 0) AS sessions_with_purchase,
           sum(conversion_rate) AS rate_sum, count(conversion_rate) AS rate_n,
           sum(session_duration_minutes) AS dur_sum, count(session_duration_minutes) AS dur_n,
           sum(event_count) AS ev_sum
    FROM sessions WHERE event_date >= {_AS_OF} - 30 GROUP BY event_date
)
SELECT event_date, total_sessions::BIGINT AS total_sessions, sessions_with_purchase::BIGINT AS sessions_with_purchase,
       {_rate('sessions_with_purchase', 'total_sessions')} AS session_conversion_rate,
       {_mean('rate_sum', 'rate_n')} AS avg_session_conversion_rate,
       {_mean('dur_sum', 'dur_n')} AS avg_session_duration_min,
       {_mean('ev_sum', 'total_sessions')} AS avg_events_per_session
FROM g ORDER BY event_date DESC"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {_HISTORY},
tiers AS (
    SELECT *, CASE WHEN total_purchases >= 10 THEN 'High Value (10+)'
                   WHEN total_purchases >= 5 THEN 'Medium Value (5-9)'
                   WHEN total_purchases >= 2 THEN 'Low Value (2-4)'
                   ELSE 'One-Time Buyer' END AS customer_segment
    FROM history
),
g AS (
    SELECT customer_segment, count(*) AS customer_count, sum(total_spent) AS spent, count(total_spent) AS spent_n,
           min(total_spent) AS min_spend, max(total_spent) AS max_spend,
           sum(aov_cents) AS aov_sum, count(aov_cents) AS aov_n
    FROM tiers GROUP BY customer_segment
)
SELECT customer_segment, customer_count::BIGINT AS customer_count,
       {_cents_mean('spent', 'spent_n')} AS avg_customer_spend,
       CAST(min_spend AS DECIMAL(22, 2)) AS min_spend, CAST(max_spend AS DECIMAL(22, 2)) AS max_spend,
       {_cents_mean_int('aov_sum', 'aov_n')} / 100.0 AS avg_order_value
FROM g
ORDER BY CASE customer_segment WHEN 'High Value (10+)' THEN 0 WHEN 'Medium Value (5-9)' THEN 1
                               WHEN 'Low Value (2-4)' THEN 2 ELSE 3 END"""

CHANNEL_LIFETIME_VALUE_SQL = f"""WITH {_HISTORY},
g AS (
    SELECT user_signup_channel, count(*) AS customer_count, sum(total_spent) AS spent, count(total_spent) AS spent_n,
           sum(total_purchases) AS purchases, sum(aov_cents) AS aov_sum, count(aov_cents) AS aov_n
    FROM history GROUP BY user_signup_channel
)
SELECT user_signup_channel, customer_count::BIGINT AS customer_count,
       CAST(spent AS DECIMAL(22, 2)) AS total_channel_revenue,
       {_cents_mean('spent', 'spent_n')} AS avg_customer_clv,
       ((200 * purchases + customer_count) // (2 * customer_count)) / 100.0 AS avg_purchases_per_customer,
       {_cents_mean_int('aov_sum', 'aov_n')} / 100.0 AS avg_order_value
FROM g ORDER BY total_channel_revenue DESC NULLS LAST"""

TOP_CUSTOMERS_SQL = f"""WITH {_HISTORY}
SELECT user_id, user_country, user_signup_channel, total_purchases, total_spent, avg_order_value,
       last_purchase_date, categories_purchased
FROM history ORDER BY total_spent DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 20"""

PRODUCT_DASHBOARD_SQL = f"""WITH {_PERFORMANCE}
SELECT product_category, product_brand, product_id, unique_viewers, total_views, total_add_to_cart,
       total_purchases, {_rate('total_purchases', 'total_views')} AS view_to_purchase_rate,
       {_rate('total_add_to_cart', 'total_views')} AS view_to_cart_rate, total_revenue
FROM performance WHERE total_views > 10
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {_PERFORMANCE},
g AS (
    SELECT product_category, count(DISTINCT product_id) AS product_count, sum(unique_viewers) AS total_viewers,
           sum(total_views) AS total_views, sum(total_purchases) AS total_purchases,
           sum(total_revenue) AS total_revenue
    FROM performance GROUP BY product_category
)
SELECT product_category, product_count::BIGINT AS product_count, total_viewers::BIGINT AS total_viewers,
       total_views::BIGINT AS total_views, total_purchases::BIGINT AS total_purchases,
       CAST(total_revenue AS DECIMAL(22, 2)) AS total_revenue,
       {_rate('total_purchases', 'total_views')} AS purchase_rate
FROM g ORDER BY total_revenue DESC NULLS LAST"""

CHANNEL_DAILY_SQL = f"""WITH {_CHANNEL_PERF}
SELECT event_date, user_signup_channel, total_sessions, unique_users, total_events, total_revenue AS revenue,
       purchase_count, {_cents_mean('total_revenue', 'purchase_count')} AS avg_order_value,
       {_rate('purchase_count', 'total_sessions')} AS session_conversion_rate
FROM channel_perf WHERE event_date >= {_AS_OF} - 30
ORDER BY event_date DESC, revenue DESC"""

CHANNEL_EFFICIENCY_SQL = f"""WITH {_SESSION_EVENTS},
g AS (
    SELECT user_signup_channel, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers,
           coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount_dec END), 0) AS total_revenue
    FROM session_events WHERE event_date >= {_AS_OF} - 30 GROUP BY user_signup_channel
)
SELECT user_signup_channel, total_events::BIGINT AS total_events, unique_users::BIGINT AS unique_users,
       purchasers::BIGINT AS purchasers, {_rate('purchasers', 'unique_users')} AS user_conversion_rate,
       CAST(total_revenue AS DECIMAL(22, 2)) AS total_revenue,
       {_cents_mean('total_revenue', 'purchasers')} AS revenue_per_buyer
FROM g ORDER BY total_revenue DESC"""

DEVICE_PERFORMANCE_SQL = f"""WITH {_DISTINCT},
g AS (
    SELECT device_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT session_id) AS session_count,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers,
           coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount_dec END), 0) AS total_revenue
    FROM distinct_events GROUP BY device_type
)
SELECT device_type, event_count::BIGINT AS event_count, unique_users::BIGINT AS unique_users,
       session_count::BIGINT AS session_count, purchasers::BIGINT AS purchasers,
       {_rate('purchasers', 'unique_users')} AS user_conversion_rate,
       CAST(total_revenue AS DECIMAL(22, 2)) AS total_revenue
FROM g ORDER BY total_revenue DESC"""

GEO_PERFORMANCE_SQL = f"""WITH {_DISTINCT},
g AS (
    SELECT country, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT session_id) AS session_count,
           coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount_dec END), 0) AS total_revenue,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN order_id END) AS purchase_count,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers
    FROM distinct_events WHERE country IS NOT NULL GROUP BY country
)
SELECT country, total_events::BIGINT AS total_events, unique_users::BIGINT AS unique_users,
       session_count::BIGINT AS session_count, CAST(total_revenue AS DECIMAL(22, 2)) AS total_revenue,
       purchase_count::BIGINT AS purchase_count, {_cents_mean('total_revenue', 'buyers')} AS revenue_per_customer
FROM g ORDER BY total_revenue DESC"""

SESSION_QUALITY_SQL = f"""WITH {_SESSIONS},
g AS (
    SELECT event_date, count(*) AS session_count, sum(event_count) AS ev_sum,
           sum(session_duration_minutes) AS dur_sum, count(session_duration_minutes) AS dur_n,
           quantile_cont(duration_hundredths, 0.5) AS median_hundredths,
           sum(CASE WHEN purchase_count > 0 THEN session_duration_minutes END) AS pdur_sum,
           count(CASE WHEN purchase_count > 0 THEN session_duration_minutes END) AS pdur_n,
           count_if(purchase_count > 0) AS purchase_sessions
    FROM sessions WHERE event_date >= {_AS_OF} - 30 GROUP BY event_date
)
SELECT event_date, session_count::BIGINT AS session_count,
       {_mean('ev_sum', 'session_count')} AS avg_events_per_session,
       {_mean('dur_sum', 'dur_n')} AS avg_session_duration_min,
       CAST(median_hundredths AS DOUBLE) / 100.0 AS median_duration_min,
       {_mean('pdur_sum', 'pdur_n')} AS avg_duration_purchase_sessions,
       purchase_sessions::BIGINT AS purchase_sessions,
       {_rate('purchase_sessions', 'session_count')} AS session_conversion_rate
FROM g ORDER BY event_date DESC"""

CART_ABANDONMENT_SQL = f"""WITH {_SESSIONS},
g AS (
    SELECT event_date, count_if(add_to_cart_count > 0 AND purchase_count = 0) AS abandoned_carts,
           count_if(purchase_count > 0) AS completed_purchases
    FROM sessions WHERE event_date >= {_AS_OF} - 30 GROUP BY event_date
)
SELECT event_date, abandoned_carts::BIGINT AS abandoned_carts, completed_purchases::BIGINT AS completed_purchases,
       {_rate('abandoned_carts', 'abandoned_carts + completed_purchases')} AS cart_abandonment_rate
FROM g ORDER BY event_date DESC"""

REPEATED_ORDER_AUDIT_SQL = f"""WITH {_DISTINCT}
SELECT order_id, count(*)::BIGINT AS purchase_events, count(DISTINCT user_id)::BIGINT AS users,
       CAST(sum(amount_dec) AS DECIMAL(22, 2)) AS total_amount, min(event_time_ts) AS first_time,
       max(event_time_ts) AS last_time
FROM distinct_events WHERE event_type = 'purchase' AND order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2"""


def _seed_sql(table: str, incoming: str, key: str, columns: str) -> str:
    return f"""SELECT {columns} FROM {table}
UNION ALL
SELECT {columns} FROM (
    SELECT * FROM {incoming} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seed_seq) = 1
) first_rows
WHERE {key} NOT IN (SELECT {key} FROM {table})"""


USER_DIMENSION_SEED_SQL = _seed_sql(
    "app_users", "incoming_users", "user_id",
    "user_id, created_at, updated_at, country, city, signup_channel, device_preference, is_active")

PRODUCT_DIMENSION_SEED_SQL = _seed_sql(
    "app_products", "incoming_products", "product_id",
    "product_id, created_at, updated_at, category, brand, price, is_active, currency, inventory_status")

SILVER_HOUR_JOB_SQL = f"""WITH {_BRONZE_PARSED},
target AS (SELECT date_trunc('hour', timezone('UTC', max(event_time_ts))) AS hs FROM valid),
kept AS (
    SELECT valid.*, hs FROM valid, target
    WHERE timezone('UTC', event_time_ts) >= hs AND timezone('UTC', event_time_ts) < hs + INTERVAL 1 HOUR
      AND date_trunc('hour', timezone('UTC', ingest_time)) BETWEEN hs - INTERVAL 1 HOUR AND hs + INTERVAL 3 HOUR
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
)
SELECT {_FIELDS}, ingest_time, event_time_ts, CAST(hs AS DATE) AS event_date,
       CAST(hour(hs) AS INTEGER) AS event_hour
FROM kept"""

GOLD_DAY_JOB_SQL = f"""WITH {_ENRICHED}
SELECT {_FACTS_EVENTS_SELECT} FROM enriched
WHERE event_date = (SELECT max(CAST(event_date AS DATE)) FROM silver_events)"""

GOLD_HOUR_JOB_SQL = f"""WITH {_ENRICHED},
target AS (SELECT date_trunc('hour', timezone('UTC', max(event_time_ts))) AS hs FROM silver_events)
SELECT {_FACTS_EVENTS_SELECT} FROM enriched, target
WHERE event_date = CAST(hs AS DATE) AND event_hour = hour(hs)"""

DAY_BACKFILL_SQL = f"""WITH {_BRONZE_PARSED}
SELECT {_FIELDS}, ingest_time, event_time_ts, {_utc_date('event_time_ts')} AS event_date,
       {_utc_hour('event_time_ts')} AS event_hour
FROM valid
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1"""

GOLD_CATALOG_REGISTER_SQL = f"""WITH {_SESSIONS}
SELECT 'analytics.facts_events' AS table_name, count(*)::BIGINT AS row_count FROM distinct_events
UNION ALL SELECT 'analytics.facts_purchases', count(*)::BIGINT FROM distinct_events WHERE event_type = 'purchase'
UNION ALL SELECT 'analytics.facts_user_sessions_hourly', count(*)::BIGINT FROM (
    SELECT DISTINCT event_date, event_hour, session_id, user_id, user_signup_channel, user_country, device_type
    FROM session_events)
UNION ALL SELECT 'analytics.facts_user_sessions', count(*)::BIGINT FROM sessions"""

RELATED_PRODUCTS_SQL = """WITH held AS (
    SELECT DISTINCT session_id, product_id FROM silver_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL
),
sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS related, count(*) AS shared
    FROM held a JOIN held b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, related) AS INTEGER) AS position,
       related AS related_product_id, shared AS shared_sessions, n AS product_sessions,
       ((20000 * shared + n) // (2 * n)) / 10000.0 AS session_share
FROM pairs JOIN sizes USING (product_id) QUALIFY position <= 10"""

PURCHASE_PRODUCT_ATTRIBUTION_SQL = f"""WITH {_DISTINCT},
credited AS (
    SELECT d.*, (SELECT max({{'t': s.event_time_ts, 'e': s.event_id, 'p': s.product_id}}) FROM distinct_events s
                 WHERE s.session_id = d.session_id AND s.event_time_ts <= d.event_time_ts AND s.product_id IS NOT NULL
                   AND s.event_type = 'add_to_cart').p AS cart,
           (SELECT max({{'t': s.event_time_ts, 'e': s.event_id, 'p': s.product_id}}) FROM distinct_events s
            WHERE s.session_id = d.session_id AND s.event_time_ts <= d.event_time_ts AND s.product_id IS NOT NULL
              AND s.event_type = 'product_view').p AS viewed
    FROM distinct_events d WHERE event_type = 'purchase'
)
SELECT event_id AS purchase_event_id, event_date, session_id, coalesce(c.product_id, cart, viewed) AS attributed_product_id,
       CASE WHEN c.product_id IS NOT NULL THEN 'purchase' WHEN cart IS NOT NULL THEN 'cart' WHEN viewed IS NOT NULL THEN 'view'
            ELSE 'none' END AS source,
       p.category AS product_category, p.brand AS product_brand, amount_dec AS purchase_amount
FROM credited c LEFT JOIN app_products p ON p.product_id = coalesce(c.product_id, cart, viewed)"""

SEARCH_PERFORMANCE_SQL = f"""WITH {_DISTINCT},
searches AS (
    SELECT nullif(regexp_replace(lower(search_term), '^[\\s\\x0b\\x{{85}}\\p{{Z}}]+|[\\s\\x0b\\x{{85}}\\p{{Z}}]+$', '', 'g'), '') AS phrase, user_id,
           results_count, EXISTS (SELECT 1 FROM distinct_events s WHERE s.session_id = d.session_id AND s.event_type = 'add_to_cart'
                                  AND s.event_time_ts > d.event_time_ts) AS carted,
           EXISTS (SELECT 1 FROM distinct_events s WHERE s.session_id = d.session_id AND s.event_type = 'purchase'
                   AND s.event_time_ts > d.event_time_ts) AS bought
    FROM distinct_events d WHERE event_type = 'search'
)
SELECT phrase, count(*) AS searches, count(DISTINCT user_id) AS users, count_if(results_count = 0)::BIGINT AS zero_result_searches,
       count_if(carted)::BIGINT AS led_to_cart, count_if(bought)::BIGINT AS led_to_purchase,
       {_rate('count_if(bought)', 'count(*)')} AS purchase_rate
FROM searches GROUP BY phrase"""

SIGNUP_COHORT_RETENTION_SQL = f"""WITH {_DISTINCT},
cohorts AS (SELECT user_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS cohort_month FROM app_users),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, event_date) AS INTEGER) AS months_since_signup, any_value(n) AS cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount_dec END), 0) AS DECIMAL(22, 2)) AS revenue,
       {_rate('count(DISTINCT user_id)', 'any_value(n)')} AS retention_rate
FROM distinct_events JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

LATE_EVENT_REFRESH_SQL = f"""WITH {_BRONZE_PARSED}
SELECT {_FIELDS}, ingest_time, event_time_ts, {_utc_date('event_time_ts')} AS event_date,
       {_utc_hour('event_time_ts')} AS event_hour
FROM (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_date, ingest_time, event_time_ts) = 1)
WHERE event_date = DATE '2026-11-23'"""

_USER_STATE = ("user_country", "user_city", "user_signup_channel", "user_device_preference", "user_created_at", "user_is_active")
_PRODUCT_STATE = ("product_category", "product_brand", "product_price", "product_currency", "product_inventory_status")


def _shown(key: str, columns: tuple[str, ...]) -> str:
    """What gold facts show of each key over time, and the times of the first and last of them."""
    return f"""{key}_shown AS (
    SELECT {key}, event_timestamp, {', '.join(columns)} FROM gold_facts_events
    WHERE {key} IS NOT NULL AND coalesce({', '.join(f'CAST({c} AS VARCHAR)' for c in columns)}) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key}, event_timestamp ORDER BY event_id DESC) = 1
),
{key}_span AS (SELECT {key}, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at FROM {key}_shown GROUP BY {key})"""


def _as_of_event(key: str, table: str, columns: tuple[str, ...]) -> str:
    """Per event, the attributes that held for its key at its time."""
    prefix = key[:-2]
    held = ", ".join(
        f"CASE WHEN a.{key} IS NOT NULL AND (n.last_at IS NULL OR d.event_time_ts > n.last_at) THEN a.{c[len(prefix):]} ELSE s.{c} END AS {c}"
        for c in columns)
    return f"""{key}_then AS (
    SELECT d.event_id, {held}
    FROM (SELECT e.*, greatest(e.event_time_ts, p.first_at) AS looked_up FROM distinct_events e LEFT JOIN {key}_span p ON e.{key} = p.{key}) d
    ASOF LEFT JOIN {key}_shown s ON d.{key} = s.{key} AND d.looked_up >= s.event_timestamp
    LEFT JOIN {key}_span n ON d.{key} = n.{key} LEFT JOIN {table} a ON d.{key} = a.{key}
)"""


DIMENSION_HISTORY_SQL = f"""WITH {_DISTINCT},
{_shown('user_id', _USER_STATE)},
{_shown('product_id', _PRODUCT_STATE)},
{_as_of_event('user_id', 'app_users', _USER_STATE)},
{_as_of_event('product_id', 'app_products', _PRODUCT_STATE)}
SELECT {_FACTS_EVENTS_SELECT} FROM distinct_events JOIN user_id_then USING (event_id) JOIN product_id_then USING (event_id)"""

GOLD_RELEASE_SQL = f"""WITH {_SESSIONS},
published AS (
    SELECT 'facts_events' AS table_name, event_date, amount FROM gold_facts_events
    UNION ALL SELECT 'facts_purchases', event_date, purchase_amount FROM gold_facts_purchases
    UNION ALL SELECT 'facts_user_sessions', event_date, total_purchase_amount FROM gold_facts_user_sessions
),
rebuilt AS (
    SELECT 'facts_events' AS table_name, event_date, amount_dec AS amount FROM distinct_events
    UNION ALL SELECT 'facts_purchases', event_date, amount_dec FROM distinct_events WHERE event_type = 'purchase'
    UNION ALL SELECT 'facts_user_sessions', event_date, total_purchase_amount FROM sessions
),
both_versions AS (
    SELECT *, 1 AS before, CAST(event_date NOT BETWEEN DATE '2026-11-01' AND DATE '2026-11-30' AS INTEGER) AS after FROM published
    UNION ALL SELECT *, 0, 1 FROM rebuilt WHERE event_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
)
SELECT table_name, event_date, CAST(sum(before) AS BIGINT) AS rows_before, CAST(sum(after) AS BIGINT) AS rows_after,
       CAST(sum(amount) FILTER (before = 1) AS DECIMAL(22, 2)) AS amount_before,
       CAST(sum(amount) FILTER (after = 1) AS DECIMAL(22, 2)) AS amount_after
FROM both_versions GROUP BY table_name, event_date"""

USER_ERASURE_SQL = """WITH held AS (
    SELECT 'app_users' AS table_name, CAST(NULL AS DATE) AS event_date, user_id FROM app_users
    UNION ALL SELECT 'bronze_events', event_date, user_id FROM bronze_events
    UNION ALL SELECT 'silver_events', CAST(event_date AS DATE), user_id FROM silver_events
    UNION ALL SELECT 'gold_facts_events', event_date, user_id FROM gold_facts_events
    UNION ALL SELECT 'gold_facts_purchases', event_date, user_id FROM gold_facts_purchases
    UNION ALL SELECT 'gold_facts_user_sessions', event_date, user_id FROM gold_facts_user_sessions),
marked AS (SELECT *, coalesce(user_id IN (SELECT user_id FROM app_users WHERE NOT is_active), FALSE) AS erased FROM held)
SELECT table_name, event_date, count(*) FILTER (erased) AS rows_removed, count(*) FILTER (NOT erased) AS rows_left
FROM marked GROUP BY table_name, event_date HAVING count(*) FILTER (erased) > 0"""

# Query name -> reference SQL.
QUERIES: dict[str, str] = {
    "valid_events": VALID_EVENTS_SQL,
    "invalid_event_quarantine": INVALID_EVENT_QUARANTINE_SQL,
    "quarantine_reasons_daily": QUARANTINE_REASONS_DAILY_SQL,
    "dedup_events": DEDUP_EVENTS_SQL,
    "constraint_audit": CONSTRAINT_AUDIT_SQL,
    "processing_latency": PROCESSING_LATENCY_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "silver_scan": SILVER_SCAN_SQL,
    "bronze_hour_scan": BRONZE_HOUR_SCAN_SQL,
    "enrich_events": ENRICH_EVENTS_SQL,
    "orphan_dimension_keys": ORPHAN_DIMENSION_KEYS_SQL,
    "active_keys": ACTIVE_KEYS_SQL,
    "facts_events": FACTS_EVENTS_SQL,
    "facts_purchases": FACTS_PURCHASES_SQL,
    "facts_user_sessions_hourly": FACTS_USER_SESSIONS_HOURLY_SQL,
    "facts_user_sessions": FACTS_USER_SESSIONS_SQL,
    "session_grain_audit": SESSION_GRAIN_AUDIT_SQL,
    "daily_revenue_reconciliation": DAILY_REVENUE_RECONCILIATION_SQL,
    "user_purchase_history": USER_PURCHASE_HISTORY_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "channel_performance": CHANNEL_PERFORMANCE_SQL,
    "revenue_by_category_brand": REVENUE_BY_CATEGORY_BRAND_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "channel_funnel": CHANNEL_FUNNEL_SQL,
    "session_conversion": SESSION_CONVERSION_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "channel_lifetime_value": CHANNEL_LIFETIME_VALUE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "product_dashboard": PRODUCT_DASHBOARD_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "channel_daily": CHANNEL_DAILY_SQL,
    "channel_efficiency": CHANNEL_EFFICIENCY_SQL,
    "device_performance": DEVICE_PERFORMANCE_SQL,
    "geo_performance": GEO_PERFORMANCE_SQL,
    "session_quality": SESSION_QUALITY_SQL,
    "cart_abandonment": CART_ABANDONMENT_SQL,
    "repeated_order_audit": REPEATED_ORDER_AUDIT_SQL,
    "user_dimension_seed": USER_DIMENSION_SEED_SQL,
    "product_dimension_seed": PRODUCT_DIMENSION_SEED_SQL,
    "silver_hour_job": SILVER_HOUR_JOB_SQL,
    "gold_day_job": GOLD_DAY_JOB_SQL,
    "gold_hour_job": GOLD_HOUR_JOB_SQL,
    "day_backfill": DAY_BACKFILL_SQL,
    "gold_catalog_register": GOLD_CATALOG_REGISTER_SQL,
    "related_products": RELATED_PRODUCTS_SQL,
    "purchase_product_attribution": PURCHASE_PRODUCT_ATTRIBUTION_SQL,
    "search_performance": SEARCH_PERFORMANCE_SQL,
    "signup_cohort_retention": SIGNUP_COHORT_RETENTION_SQL,
    "late_event_refresh": LATE_EVENT_REFRESH_SQL,
    "dimension_history": DIMENSION_HISTORY_SQL,
    "gold_release": GOLD_RELEASE_SQL,
    "user_erasure": USER_ERASURE_SQL,
}
