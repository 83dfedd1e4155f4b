"""Reference SQL (DuckDB dialect) for the publishing jobs and the test reports."""

from itinera.plans.event_sql import STATE_EVENTS, utc_date
from itinera.plans.payment_sql import FACT, HISTORY, STAGED

_REQUIRED = ("event_id IS NOT NULL AND event_domain IS NOT NULL AND event_name IS NOT NULL "
             "AND entity_type IS NOT NULL AND entity_id IS NOT NULL AND occurred_at IS NOT NULL")

INGEST_EVENT_DELIVERIES = f"SELECT *, {utc_date('occurred_at')} AS event_date FROM bi_events WHERE {_REQUIRED}"

SCAN_EVENT_RANGE = f"""
SELECT *, {utc_date('occurred_at')} AS event_date FROM bi_events
WHERE occurred_at IS NOT NULL AND {utc_date('occurred_at')} BETWEEN DATE '2026-04-01' AND DATE '2026-04-07'
"""

RANGE_STATE_AND_GAPS = f"""
WITH april AS (SELECT * FROM bi_events
               WHERE {utc_date('occurred_at')} BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'),
{STATE_EVENTS.replace('FROM bi_events', 'FROM april')},
placed AS (
  SELECT *, lag(new_status) OVER entity AS expected, lead(event_id) OVER entity IS NULL AS is_last
  FROM state_events
  WINDOW entity AS (PARTITION BY entity_type, entity_id ORDER BY occurred_at, sequence_number NULLS FIRST, event_id)),
judged AS (SELECT *, expected IS NOT NULL AND previous_status IS DISTINCT FROM expected AS is_gap FROM placed)
SELECT entity_type, entity_id, max(new_status) FILTER (is_last) AS current_status, max(occurred_at) AS status_since,
       count(*)::BIGINT AS transitions, (count(*) FILTER (is_gap))::BIGINT AS gaps,
       min(occurred_at) FILTER (is_gap) AS first_gap_at
FROM judged GROUP BY entity_type, entity_id
"""

EXPORT_RAW_LAYER = f"""
SELECT 'bi_events' AS table_name, {utc_date('occurred_at')} AS partition_date, count(*)::BIGINT AS row_count
FROM bi_events GROUP BY 2
UNION ALL
SELECT 'raw_payments', {utc_date('created_at')}, count(*)::BIGINT FROM raw_payments GROUP BY 2
UNION ALL
SELECT 'raw_reservations', snapshot_date, count(*)::BIGINT FROM raw_reservations GROUP BY 2
"""


def _report(rows: str) -> str:
    return (f"SELECT test_name, violations::BIGINT AS violations, severity, "
            f"CASE WHEN violations = 0 THEN 'pass' ELSE severity END AS outcome FROM ({rows}) AS t")


_SOURCE_ROWS = """
SELECT 'unique_raw_payments_id' AS test_name,
       (SELECT count(*) FROM (SELECT id FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
         AS violations, 'error' AS severity
UNION ALL SELECT 'not_null_raw_payments_id', (SELECT count(*) FROM raw_payments WHERE id IS NULL), 'error'
UNION ALL SELECT 'not_null_raw_payments_reservation_id',
       (SELECT count(*) FROM raw_payments WHERE reservation_id IS NULL), 'error'
UNION ALL SELECT 'not_null_raw_reservations_reservation_id',
       (SELECT count(*) FROM raw_reservations WHERE reservation_id IS NULL), 'error'
UNION ALL SELECT 'not_null_raw_reservations_snapshot_date',
       (SELECT count(*) FROM raw_reservations WHERE snapshot_date IS NULL), 'error'
UNION ALL SELECT 'unique_combination_raw_reservations_reservation_id_snapshot_date',
       (SELECT count(*) FROM (SELECT 1 FROM raw_reservations GROUP BY reservation_id, snapshot_date
                              HAVING count(*) > 1)), 'error'
"""

_STAGING_ROWS = """
SELECT 'unique_stg_payments_payment_event_id' AS test_name,
       (SELECT count(*) FROM (SELECT payment_event_id FROM staged WHERE payment_event_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS violations, 'error' AS severity
UNION ALL SELECT 'not_null_stg_payments_payment_event_id',
       (SELECT count(*) FROM staged WHERE payment_event_id IS NULL), 'error'
UNION ALL SELECT 'not_null_stg_payments_reservation_id',
       (SELECT count(*) FROM staged WHERE reservation_id IS NULL), 'error'
UNION ALL SELECT 'relationships_stg_payments_reservation_id',
       (SELECT count(*) FROM staged s WHERE reservation_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM history h WHERE h.reservation_id = s.reservation_id)), 'warn'
UNION ALL SELECT 'accepted_values_stg_payments_status',
       (SELECT count(DISTINCT status) FROM staged
        WHERE status NOT IN ('pending', 'processing', 'succeeded', 'failed', 'refunded')), 'error'
UNION ALL SELECT 'accepted_values_stg_payments_action',
       (SELECT count(DISTINCT action) FROM staged WHERE action NOT IN ('initiation', 'callback', 'resolution')),
       'error'
UNION ALL SELECT 'accepted_range_stg_payments_amount_usd', (SELECT count(*) FROM staged WHERE amount_usd < 0), 'error'
UNION ALL SELECT 'not_null_where_stg_payments_payment_id',
       (SELECT count(*) FROM staged WHERE action <> 'initiation' AND payment_id IS NULL), 'warn'
UNION ALL SELECT 'not_null_stg_reservations_reservation_id',
       (SELECT count(*) FROM history WHERE reservation_id IS NULL), 'error'
UNION ALL SELECT 'not_null_stg_reservations_new_status', (SELECT count(*) FROM history WHERE new_status IS NULL), 'error'
UNION ALL SELECT 'not_null_stg_reservations_valid_from', (SELECT count(*) FROM history WHERE valid_from IS NULL), 'error'
UNION ALL SELECT 'not_null_stg_reservations_is_current', (SELECT count(*) FROM history WHERE is_current IS NULL), 'error'
UNION ALL SELECT 'accepted_values_stg_reservations_new_status',
       (SELECT count(DISTINCT new_status) FROM history
        WHERE new_status NOT IN ('pending', 'approved', 'completed', 'pending_cancellation', 'cancelled')), 'error'
UNION ALL SELECT 'accepted_values_stg_reservations_is_current',
       (SELECT count(DISTINCT is_current) FROM history WHERE is_current NOT IN (true, false)), 'error'
UNION ALL SELECT 'unique_combination_stg_reservations_reservation_id_valid_from',
       (SELECT count(*) FROM (SELECT 1 FROM history GROUP BY reservation_id, valid_from HAVING count(*) > 1)), 'error'
"""

_FACT_ROWS = """
SELECT 'unique_payment_key' AS test_name,
       (SELECT count(*) FROM (SELECT payment_key FROM fact WHERE payment_key IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS violations, 'error' AS severity
UNION ALL SELECT 'not_null_payment_key', (SELECT count(*) FROM fact WHERE payment_key IS NULL), 'error'
UNION ALL SELECT 'not_null_reservation_id', (SELECT count(*) FROM fact WHERE reservation_id IS NULL), 'error'
UNION ALL SELECT 'not_null_final_status', (SELECT count(*) FROM fact WHERE final_status IS NULL), 'error'
UNION ALL SELECT 'not_null_is_unresolved', (SELECT count(*) FROM fact WHERE is_unresolved IS NULL), 'error'
UNION ALL SELECT 'not_null_had_failed_attempt_prior_24h',
       (SELECT count(*) FROM fact WHERE had_failed_attempt_prior_24h IS NULL), 'error'
UNION ALL SELECT 'accepted_values_final_status',
       (SELECT count(DISTINCT final_status) FROM fact
        WHERE final_status NOT IN ('pending', 'processing', 'succeeded', 'failed', 'refunded')), 'error'
UNION ALL SELECT 'accepted_range_amount_usd', (SELECT count(*) FROM fact WHERE amount_usd < 0), 'error'
UNION ALL SELECT 'accepted_values_had_failed_attempt_prior_24h',
       (SELECT count(DISTINCT had_failed_attempt_prior_24h) FROM fact
        WHERE had_failed_attempt_prior_24h NOT IN (true, false)), 'error'
"""

_SINGULAR_ROWS = """
SELECT 'assert_one_current_interval_per_reservation' AS test_name,
       (SELECT count(*) FROM (SELECT reservation_id FROM history GROUP BY 1 HAVING count_if(is_current) <> 1))
         AS violations, 'error' AS severity
"""

SOURCE_TEST_REPORT = _report(_SOURCE_ROWS)
STAGING_TEST_REPORT = f"WITH {STAGED}, {HISTORY} " + _report(_STAGING_ROWS)
FACT_TEST_REPORT = f"WITH {FACT} " + _report(_FACT_ROWS)
RUN_DATA_TESTS = (f"WITH {FACT} " + _report(
    f"{_SOURCE_ROWS} UNION ALL {_STAGING_ROWS} UNION ALL {_FACT_ROWS} UNION ALL {_SINGULAR_ROWS}"))

BY_QUERY = {
}
