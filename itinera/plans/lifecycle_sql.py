"""Reference SQL (DuckDB dialect) for the lifecycle jobs, over views named after the tables."""

from itinera.plans.event_sql import CURRENT_STATE, DEDUPED, STATE_EVENTS, json_text, utc_date
from itinera.plans.payment_sql import FACT

_REQUIRED = ("event_id IS NOT NULL AND event_domain IS NOT NULL AND event_name IS NOT NULL "
             "AND entity_type IS NOT NULL AND entity_id IS NOT NULL AND occurred_at IS NOT NULL")
_LATEST = "ORDER BY occurred_at DESC, sequence_number DESC NULLS LAST, event_id DESC"


def amount(path: str, payload: str = "payload") -> str:
    """A JSON number, or a string that spells a plain decimal number, as an amount."""
    return (f"CASE WHEN json_valid({payload}) THEN CASE "
            f"WHEN json_type({payload}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"OR (json_type({payload}, '{path}') = 'VARCHAR' AND regexp_full_match({payload}->>'{path}', '-?[0-9]+(\\.[0-9]+)?')) "
            f"THEN try_cast({payload}->>'{path}' AS DECIMAL(38, 9)) END END")


DAILY_STATUS_CENSUS = f"""
WITH {STATE_EVENTS},
days AS (SELECT CAST(unnest(generate_series(min({utc_date('occurred_at')}), max({utc_date('occurred_at')}),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM state_events),
standing AS (
  SELECT day, entity_type, entity_id, new_status AS status
  FROM days JOIN state_events ON {utc_date('occurred_at')} <= day
  QUALIFY row_number() OVER (PARTITION BY day, entity_type, entity_id {_LATEST}) = 1)
SELECT day, entity_type, status, count(*)::BIGINT AS entities FROM standing GROUP BY ALL
"""

PAYMENT_FEED_LOG_AGREEMENT = f"""
WITH {STATE_EVENTS}, {FACT},
owners AS (
  SELECT entity_id, min({json_text('$.reservation_id')}) AS reservation_id
  FROM state_events WHERE entity_type = 'payment' GROUP BY 1),
log AS (
  SELECT o.reservation_id, s.occurred_at, s.sequence_number, s.event_id, s.new_status
  FROM state_events s JOIN owners o USING (entity_id) WHERE s.entity_type = 'payment'),
spans AS (
  SELECT p.*, (SELECT min(q.initiated_at) FROM fact q
               WHERE q.reservation_id = p.reservation_id AND q.initiated_at > p.initiated_at) AS until FROM fact p),
matched AS (
  SELECT p.payment_key, p.reservation_id, p.amount_usd, p.initiated_at, p.final_status AS feed_status,
         l.new_status AS log_status, l.occurred_at AS log_since
  FROM spans p LEFT JOIN log l ON l.reservation_id = p.reservation_id AND l.occurred_at >= p.initiated_at
    AND (p.until IS NULL OR l.occurred_at < p.until)
  QUALIFY row_number() OVER (PARTITION BY p.payment_key {_LATEST.replace('ORDER BY ', 'ORDER BY l.').replace(', ', ', l.')}) = 1)
SELECT *, CASE WHEN log_since IS NULL THEN 'missing_in_log'
  WHEN (feed_status IN ('pending', 'processing') AND log_status IN ('initiated', 'processing'))
    OR feed_status = log_status THEN 'agree'
  WHEN feed_status IN ('pending', 'processing') THEN 'feed_unresolved'
  WHEN log_status IN ('initiated', 'processing') THEN 'log_unresolved'
  ELSE 'status_differs' END AS outcome
FROM matched
"""

BUILD_BOOKING_FACT = f"""
WITH {STATE_EVENTS}, {CURRENT_STATE}, {FACT},
bookings AS (SELECT * FROM state_events WHERE entity_type = 'booking'),
starts AS (
  SELECT entity_id, subject_user_id, payload FROM bookings WHERE new_status = 'initialized'
  QUALIFY row_number() OVER (PARTITION BY entity_id
                             ORDER BY occurred_at, sequence_number NULLS FIRST, event_id) = 1),
steps AS (
  SELECT entity_id, min(occurred_at) FILTER (new_status = 'initialized') AS initialized_at,
         min(occurred_at) FILTER (new_status = 'requested') AS requested_at,
         min(occurred_at) FILTER (new_status = 'approved') AS approved_at,
         min(occurred_at) FILTER (new_status = 'completed') AS completed_at,
         min(occurred_at) FILTER (new_status = 'pending_cancellation') AS cancellation_requested_at,
         min(occurred_at) FILTER (new_status = 'cancelled') AS cancelled_at
  FROM bookings GROUP BY 1),
paid AS (
  SELECT reservation_id, count(*)::BIGINT AS payments, sum(amount_usd) FILTER (final_status = 'succeeded') AS revenue
  FROM fact GROUP BY 1)
SELECT entity_id AS reservation_id, f.subject_user_id AS traveler_id, c.company_id,
       {json_text('$.hotel_id', 'f.payload')} AS hotel_id, {json_text('$.payment_policy', 'f.payload')} AS payment_policy,
       {amount('$.total_usd', 'f.payload')} AS booked_usd, initialized_at, requested_at, approved_at, completed_at,
       cancellation_requested_at, cancelled_at, current_status, coalesce(p.payments, 0) AS payments, p.revenue
FROM steps JOIN current_state s USING (entity_id) LEFT JOIN starts f USING (entity_id)
LEFT JOIN companies c ON c.reservation_id = entity_id LEFT JOIN paid p ON p.reservation_id = entity_id
WHERE s.entity_type = 'booking'
"""

REVENUE_RECONCILIATION = f"""
WITH {FACT}, {DEDUPED},
feed AS (SELECT reservation_id, round(sum(amount_usd), 2) AS feed_usd
         FROM fact WHERE final_status = 'succeeded' GROUP BY 1),
moves AS (
  SELECT {json_text('$.reservation_id')} AS reservation_id,
         CASE WHEN event_name = 'payment_charged' THEN {amount('$.amount_usd')} ELSE -({amount('$.refund_usd')}) END AS usd
  FROM deduped WHERE {_REQUIRED} AND environment = 'prod' AND event_name IN ('payment_charged', 'payment_refunded')),
log AS (SELECT reservation_id, round(sum(usd), 2) AS log_usd FROM moves GROUP BY 1),
nights AS (SELECT *, max(snapshot_date) OVER (PARTITION BY reservation_id) AS latest FROM raw_reservations),
booked AS (SELECT reservation_id, round(max(CAST(amount_usd AS DECIMAL(38, 9))) FILTER (NOT isnan(amount_usd)), 2) AS booked_usd
           FROM nights WHERE snapshot_date = latest GROUP BY 1)
SELECT reservation_id, booked_usd, feed_usd, log_usd, coalesce(feed_usd, 0) - coalesce(log_usd, 0) AS feed_minus_log_usd
FROM booked FULL JOIN feed USING (reservation_id) FULL JOIN log USING (reservation_id)
WHERE reservation_id IS NOT NULL AND coalesce(booked_usd, feed_usd, log_usd) IS NOT NULL
"""

CHARGE_RESTATEMENTS = f"""
WITH deliveries AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY event_id) AS landed_at FROM bi_events
  WHERE {_REQUIRED} AND environment = 'prod' AND event_name = 'payment_charged'),
charges AS (
  SELECT {utc_date('occurred_at')} AS day, landed_at, coalesce({amount('$.amount_usd')}, 0) AS usd,
         timezone('UTC', landed_at) AS landed
  FROM deliveries QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, loaded_at NULLS FIRST,
                                             occurred_at, payload NULLS LAST) = 1)
SELECT day, count(*)::BIGINT AS charges, sum(usd) AS charged_usd,
       coalesce(sum(usd) FILTER (landed < day + INTERVAL 1 DAY), 0) AS usd_at_close,
       coalesce(sum(usd) FILTER (landed < day + INTERVAL 2 DAY), 0) AS usd_after_1_day,
       coalesce(sum(usd) FILTER (landed < day + INTERVAL 4 DAY), 0) AS usd_after_3_days,
       max(landed_at) AS last_landed_at
FROM charges GROUP BY 1
"""

NIGHTLY_EVENT_BUILD = f"""
WITH {STATE_EVENTS}, {CURRENT_STATE},
both_records AS (
  SELECT entity_type, entity_id, current_status, status_since, status,
         status IS NOT NULL AND status IS DISTINCT FROM current_status
           AND coalesce(status_since <= TIMESTAMPTZ '2026-05-31 00:00:00+00', true) AS corrected
  FROM current_state FULL JOIN service_states USING (entity_type, entity_id))
SELECT entity_type, entity_id, CASE WHEN corrected THEN status ELSE current_status END AS current_status,
       CASE WHEN corrected THEN TIMESTAMPTZ '2026-05-31 00:00:00+00' ELSE status_since END AS status_since, corrected
FROM both_records
"""

BY_QUERY = {
    "daily_status_census": DAILY_STATUS_CENSUS,
    "payment_feed_log_agreement": PAYMENT_FEED_LOG_AGREEMENT,
    "build_booking_fact": BUILD_BOOKING_FACT,
    "revenue_reconciliation": REVENUE_RECONCILIATION,
    "charge_restatements": CHARGE_RESTATEMENTS,
    "nightly_event_build": NIGHTLY_EVENT_BUILD,
}
