"""Reference SQL for the status-feed reports, batch and streaming."""

from __future__ import annotations

from churnlake.config import LATE_AFTER_SECONDS
from churnlake.plans.silver_sql import EXTRACT_ROWS_SQL
from churnlake.plans.sql_text import pct

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM status_events"
_DELAY = "floor((epoch_us(published_ts) - epoch_us(event_ts)) / 1000000)"
_MONTH = "(date_trunc('month', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"

STATUS_EVENT_DEDUP_SQL = (
    "SELECT event_id, customer_id, event_ts, published_ts, new_status, churn_category, churn_reason, "
    f"channel, agent_note FROM ({DISTINCT_EVENTS_SQL})"
)

LATE_EVENT_REPORT_SQL = f"""
SELECT {_MONTH} AS month_start, count(*) AS events,
       count(*) FILTER (WHERE {_DELAY} > {LATE_AFTER_SECONDS}) AS late_events,
       CAST(max({_DELAY}) AS DOUBLE) / 86400 AS max_delay_days
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY 1
"""

EVENT_CHURN_REASONS_SQL = f"""
SELECT churn_category, churn_reason, count(*) AS count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM ({DISTINCT_EVENTS_SQL}) WHERE new_status = 'Churned' GROUP BY churn_category, churn_reason
"""

ORPHAN_STATUS_EVENTS_SQL = f"""
SELECT event_id, customer_id, event_ts, new_status FROM ({DISTINCT_EVENTS_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM churn_extracts c WHERE c.customer_id = e.customer_id)
"""

STATUS_STREAM_UPSERT_SQL = f"""
SELECT customer_id, new_status AS status, event_ts AS status_ts, event_id, churn_category, churn_reason
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, event_id DESC) AS rn
      FROM ({DISTINCT_EVENTS_SQL})) WHERE rn = 1
"""

MONTHLY_STATUS_EVENT_COUNTS_SQL = f"""
SELECT {_MONTH} AS month_start, new_status, count(*) AS events, count(DISTINCT customer_id) AS customers
FROM ({DISTINCT_EVENTS_SQL}) WHERE {_DELAY} <= {LATE_AFTER_SECONDS} GROUP BY 1, 2
"""

WEEKLY_CHURN_EVENTS_SLIDING_SQL = f"""
WITH counted AS (
  SELECT DISTINCT event_id, event_ts FROM status_events
  WHERE new_status = 'Churned' AND {_DELAY} <= {LATE_AFTER_SECONDS}),
starts AS (
  SELECT event_id, date_trunc('day', event_ts AT TIME ZONE 'UTC') - to_days(CAST(k AS INTEGER)) AS ws
  FROM counted, range(0, 7) AS t(k))
SELECT ws AT TIME ZONE 'UTC' AS window_start, (ws + INTERVAL 7 DAY) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS churn_events
FROM starts GROUP BY ws
"""

# Each event with its customer's extract row in force at that moment.
STATUS_EVENT_CONTEXT_SQL = f"""
SELECT event_id, e.customer_id, event_ts, new_status, extract_ts AS record_ts,
       contract, payment_method, tenure_in_months, monthly_charge
FROM (SELECT DISTINCT event_id, customer_id, event_ts, new_status FROM status_events) e
LEFT JOIN ({EXTRACT_ROWS_SQL}) r ON r.customer_id = e.customer_id AND r.extract_ts <= e.event_ts
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY extract_ts DESC NULLS LAST) = 1
"""

_COUNTED = (
    "(SELECT DISTINCT event_id, customer_id, event_ts, new_status, churn_category, churn_reason, channel "
    "FROM status_events WHERE published_ts <= event_ts + INTERVAL 30 DAY)"
)

CHURN_WINBACK_SQL = f"""
SELECT c.event_id AS churn_event_id, c.customer_id, c.event_ts AS churned_at, c.churn_category, c.churn_reason,
       r.event_id AS return_event_id, r.event_ts AS returned_at, r.channel AS return_channel
FROM {_COUNTED} c JOIN {_COUNTED} r ON r.customer_id = c.customer_id AND r.event_ts > c.event_ts
     AND r.event_ts <= c.event_ts + INTERVAL 30 DAY
WHERE c.new_status = 'Churned' AND r.new_status = 'Joined'
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY r.event_ts, r.event_id) = 1
"""

SILENT_NEW_CUSTOMERS_SQL = f"""
SELECT event_id AS joined_event_id, customer_id, event_ts AS joined_at, event_ts + INTERVAL 60 DAY AS silent_until, channel
FROM {_COUNTED} j
WHERE new_status = 'Joined'
  AND (SELECT max(published_ts) FROM status_events) > event_ts + INTERVAL 90 DAY
  AND NOT EXISTS (SELECT 1 FROM {_COUNTED} o WHERE o.customer_id = j.customer_id AND o.event_id <> j.event_id
                  AND o.event_ts >= j.event_ts AND o.event_ts <= j.event_ts + INTERVAL 60 DAY)
"""

STATUS_CHANGE_BURSTS_SQL = f"""
WITH steps AS (
  SELECT *, CASE WHEN event_ts < lag(event_ts) OVER w + INTERVAL 7 DAY THEN 0 ELSE 1 END AS starts
  FROM {_COUNTED} WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, event_id)),
bursts AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS burst FROM steps)
SELECT customer_id, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS events,
       list(new_status ORDER BY event_ts, event_id) AS statuses
FROM bursts GROUP BY customer_id, burst HAVING count(*) > 1
"""
