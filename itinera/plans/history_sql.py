"""Reference SQL (DuckDB dialect) for the reservation-history questions."""

from itinera.plans.event_sql import CURRENT_STATE, STATE_EVENTS
from itinera.plans.payment_sql import HISTORY

BUILD_RESERVATION_HISTORY = f"WITH {HISTORY} SELECT * FROM history"

SNAPSHOT_GAPS = """
WITH nights AS (SELECT DISTINCT reservation_id, snapshot_date FROM raw_reservations),
pairs AS (
  SELECT reservation_id, lag(snapshot_date) OVER (PARTITION BY reservation_id ORDER BY snapshot_date) AS gap_after,
         snapshot_date AS gap_before
  FROM nights)
SELECT reservation_id, gap_after, gap_before, CAST(date_diff('day', gap_after, gap_before) - 1 AS INTEGER)
         AS missing_nights
FROM pairs WHERE date_diff('day', gap_after, gap_before) > 1
"""

RESERVATION_DISAPPEARANCES = """
WITH latest AS (SELECT max(snapshot_date) AS d FROM raw_reservations),
last_night AS (
  SELECT reservation_id, snapshot_date AS last_seen, status AS last_status FROM raw_reservations
  QUALIFY row_number() OVER (PARTITION BY reservation_id
                             ORDER BY snapshot_date DESC, (status IS NOT NULL) DESC, status DESC) = 1)
SELECT reservation_id, last_seen, CAST(date_diff('day', last_seen, (SELECT d FROM latest)) AS INTEGER)
         AS nights_absent,
       last_status, coalesce(last_status IN ('completed', 'cancelled'), false) AS ended_in_terminal
FROM last_night WHERE last_seen < (SELECT d FROM latest)
"""

TIME_IN_STATUS_HISTORY = f"""
WITH {HISTORY}
SELECT new_status, count(*)::BIGINT AS intervals, count(valid_to)::BIGINT AS closed_intervals,
       avg(date_diff('day', valid_from, valid_to)) AS avg_observed_days,
       CAST(max(date_diff('day', valid_from, valid_to)) AS INTEGER) AS max_observed_days
FROM history GROUP BY new_status
"""

RESERVATION_STATUS_AS_OF = f"""
WITH {HISTORY}
SELECT reservation_id, new_status AS status, valid_from, company_id, amount_usd FROM history
WHERE valid_from <= DATE '2026-04-15' AND (valid_to IS NULL OR valid_to > DATE '2026-04-15')
QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY valid_from DESC, new_status ASC) = 1
"""

CANCELLATION_RATE_WEEKLY = f"""
WITH {HISTORY},
per_res AS (
  SELECT reservation_id, min(valid_from) AS first_seen, bool_or(coalesce(new_status = 'cancelled', false)) AS cancelled
  FROM history GROUP BY 1)
SELECT CAST(date_trunc('week', first_seen) AS DATE) AS week, count(*)::BIGINT AS reservations,
       count_if(cancelled)::BIGINT AS cancelled_reservations, count_if(cancelled)::DOUBLE / count(*) AS cancellation_rate
FROM per_res GROUP BY 1
"""

CHECK_ONE_CURRENT_INTERVAL = f"""
WITH {HISTORY}
SELECT reservation_id, count_if(is_current)::BIGINT AS current_intervals FROM history
GROUP BY reservation_id HAVING count_if(is_current) <> 1
"""

CHECK_SNAPSHOT_GRAIN = """
SELECT reservation_id, snapshot_date, count(*)::BIGINT AS row_count FROM raw_reservations
GROUP BY reservation_id, snapshot_date HAVING count(*) > 1
"""

SNAPSHOT_LOG_DISAGREEMENTS = f"""
WITH {HISTORY}, {STATE_EVENTS}, {CURRENT_STATE},
snap AS (SELECT reservation_id, min(new_status) AS snapshot_status FROM history WHERE is_current GROUP BY 1),
logged AS (
  SELECT entity_id AS reservation_id,
         CASE WHEN current_status IN ('initialized', 'requested') THEN 'pending' ELSE current_status END AS log_status
  FROM current_state WHERE entity_type = 'booking')
SELECT coalesce(s.reservation_id, l.reservation_id) AS reservation_id, s.snapshot_status, l.log_status,
       CASE WHEN l.reservation_id IS NULL THEN 'missing_in_log'
            WHEN s.reservation_id IS NULL THEN 'missing_in_snapshots'
            ELSE 'status_differs' END AS kind
FROM snap s FULL OUTER JOIN logged l ON s.reservation_id = l.reservation_id
WHERE s.reservation_id IS NULL OR l.reservation_id IS NULL OR s.snapshot_status IS DISTINCT FROM l.log_status
"""

BY_QUERY = {
    "build_reservation_history": BUILD_RESERVATION_HISTORY,
    "snapshot_gaps": SNAPSHOT_GAPS,
    "reservation_disappearances": RESERVATION_DISAPPEARANCES,
    "time_in_status_history": TIME_IN_STATUS_HISTORY,
    "reservation_status_as_of": RESERVATION_STATUS_AS_OF,
    "cancellation_rate_weekly": CANCELLATION_RATE_WEEKLY,
    "check_one_current_interval": CHECK_ONE_CURRENT_INTERVAL,
    "check_snapshot_grain": CHECK_SNAPSHOT_GRAIN,
    "snapshot_log_disagreements": SNAPSHOT_LOG_DISAGREEMENTS,
}
