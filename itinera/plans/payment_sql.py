"""Reference SQL (DuckDB dialect) for staging, the payment fact, metrics and their checks.

Each constant states what one job returns, over views named after the raw
tables; tests run both and compare the results as multisets.
"""

from itinera.plans.event_sql import utc_date

_MONEY = "try_cast(amount_usd AS DECIMAL(38, 9))"

STAGED_ROWS = (f"staged_rows AS (SELECT id AS payment_event_id, nullif(payment_id, '') AS payment_id, "
               f"reservation_id, action, status, {_MONEY} AS amount_usd, payment_method, payment_policy, "
               f"created_at, updated_at FROM raw_payments)")
VERSION_ORDER = ("updated_at DESC NULLS LAST, status ASC NULLS LAST, action ASC NULLS LAST, payment_id ASC NULLS LAST, "
                 "reservation_id ASC NULLS LAST, amount_usd ASC NULLS LAST, payment_method ASC NULLS LAST, "
                 "payment_policy ASC NULLS LAST, created_at ASC NULLS LAST")
STAGED = (f"{STAGED_ROWS}, staged AS (SELECT * FROM staged_rows QUALIFY row_number() OVER ("
          f"PARTITION BY payment_event_id ORDER BY {VERSION_ORDER}) = 1)")

_NIGHT_ORDER = ("snapshot_date ASC, status ASC NULLS FIRST, company_id ASC NULLS FIRST, "
                "traveler_id ASC NULLS FIRST, amount_usd ASC NULLS FIRST")
HISTORY = f"""
ordered_nights AS (
  SELECT *, lag(status) OVER (PARTITION BY reservation_id ORDER BY {_NIGHT_ORDER}) AS prev
  FROM raw_reservations),
transitions AS (SELECT * FROM ordered_nights WHERE status IS DISTINCT FROM prev),
history AS (
  SELECT reservation_id, prev AS previous_status, status AS new_status, snapshot_date AS valid_from,
         lead(snapshot_date) OVER w AS valid_to, lead(snapshot_date) OVER w IS NULL AS is_current,
         company_id, traveler_id, {_MONEY} AS amount_usd
  FROM transitions
  WINDOW w AS (PARTITION BY reservation_id ORDER BY {_NIGHT_ORDER}))"""

FACT = f"""
{STAGED}, {HISTORY},
keyed AS (SELECT *, coalesce(payment_id, 'unassigned_' || payment_event_id) AS payment_key FROM staged),
final_rows AS (
  SELECT *, min(created_at) OVER (PARTITION BY payment_key) AS initiated_at FROM keyed
  QUALIFY row_number() OVER (PARTITION BY payment_key
                             ORDER BY updated_at DESC NULLS LAST, payment_event_id DESC) = 1),
companies AS (SELECT reservation_id, min(company_id) AS company_id FROM history GROUP BY 1),
payments AS (
  SELECT f.payment_key, f.reservation_id, c.company_id, f.status AS final_status, f.action AS final_action,
         f.amount_usd, f.payment_method, f.payment_policy, f.initiated_at, f.updated_at AS resolved_at,
         f.payment_id IS NULL AS is_unresolved
  FROM final_rows f LEFT JOIN companies c USING (reservation_id)),
fact AS (
  SELECT p.*, EXISTS (
      SELECT 1 FROM payments q
      WHERE q.reservation_id = p.reservation_id AND q.payment_key <> p.payment_key AND q.final_status = 'failed'
        AND epoch_us(q.resolved_at) >= epoch_us(p.initiated_at) - 86400000000
        AND epoch_us(q.resolved_at) < epoch_us(p.initiated_at)) AS had_failed_attempt_prior_24h
  FROM payments p)"""

_REVENUE = "sum(CASE WHEN final_status = 'succeeded' THEN amount_usd END)"
_METRICS = (f"{_REVENUE} AS total_revenue, count(payment_key)::BIGINT AS payment_count, "
            f"count_if(coalesce(final_status = 'failed', false))::BIGINT AS failed_payment_count, "
            f"CAST({_REVENUE} AS DOUBLE) / nullif(count(payment_key), 0) AS avg_payment_value, "
            f"count_if(coalesce(final_status = 'failed', false))::DOUBLE / nullif(count(payment_key), 0) AS failed_payment_rate")


def _month(ts: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {ts})) AS DATE)"


def _week(ts: str) -> str:
    return f"CAST(date_trunc('week', timezone('UTC', {ts})) AS DATE)"


STAGE_PAYMENT_ROWS = f"WITH {STAGED_ROWS} SELECT * FROM staged_rows"

STAGE_PAYMENTS_FULL = f"WITH {STAGED} SELECT * FROM staged"

PAYMENT_KEYS = f"""
WITH {STAGED_ROWS}
SELECT payment_event_id, payment_id, reservation_id, status, updated_at,
       coalesce(payment_id, 'unassigned_' || payment_event_id) AS payment_key, payment_id IS NULL AS is_unresolved
FROM staged_rows
"""

BUILD_PAYMENT_FACT = f"WITH {FACT} SELECT * FROM fact"

PAYMENT_METRIC_TOTALS = f"WITH {FACT} SELECT {_METRICS} FROM fact"

METRICS_BY_POLICY_MONTH = f"""
WITH {FACT}
SELECT payment_policy, {_month('initiated_at')} AS month, {_METRICS}
FROM fact GROUP BY ALL
"""

METRICS_BY_METHOD_STATUS_WEEK = f"""
WITH {FACT}
SELECT payment_method, final_status, {_week('initiated_at')} AS week, {_METRICS}
FROM fact GROUP BY ALL
"""

DAILY_COMPANY_PAYMENT_METRICS = f"""
WITH {FACT}
SELECT company_id, {utc_date('initiated_at')} AS day, count(payment_key)::BIGINT AS payment_count,
       count_if(coalesce(final_status = 'failed', false))::BIGINT AS failed_payment_count, {_REVENUE} AS total_revenue,
       CAST({_REVENUE} AS DOUBLE) / nullif(count(payment_key), 0) AS avg_payment_value,
       count_if(coalesce(final_status = 'failed', false))::DOUBLE / nullif(count(payment_key), 0) AS failed_payment_rate,
       count_if(had_failed_attempt_prior_24h)::BIGINT AS flagged_payment_count
FROM fact GROUP BY ALL
"""

REFUND_RATE_BY_COMPANY_MONTH = f"""
WITH {FACT}
SELECT company_id, {_month('initiated_at')} AS month, count(*)::BIGINT AS settled_payments,
       count_if(coalesce(final_status = 'refunded', false))::BIGINT AS refunded_payments,
       count_if(coalesce(final_status = 'refunded', false))::DOUBLE / count(*) AS refund_rate,
       sum(CASE WHEN final_status = 'refunded' THEN amount_usd END) AS refunded_amount
FROM fact WHERE final_status IN ('succeeded', 'refunded') GROUP BY ALL
"""

TOP_COMPANIES_BY_REVENUE = f"""
WITH {FACT},
per AS (
  SELECT company_id, {_month('initiated_at')} AS month, {_REVENUE} AS total_revenue,
         count(payment_key)::BIGINT AS payment_count
  FROM fact WHERE company_id IS NOT NULL GROUP BY ALL)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total_revenue DESC, company_id ASC) AS INTEGER)
         AS revenue_rank, company_id, total_revenue, payment_count
FROM per WHERE total_revenue IS NOT NULL
QUALIFY revenue_rank <= 10
"""

FAILED_PAYMENT_RECOVERY = f"""
WITH {FACT},
failed AS (SELECT payment_key, reservation_id, resolved_at AS failed_at FROM fact WHERE final_status = 'failed'),
candidates AS (
  SELECT f.payment_key, s.payment_key AS recovery_payment_key, s.initiated_at
  FROM failed f JOIN fact s
    ON s.reservation_id = f.reservation_id AND s.final_status = 'succeeded'
   AND epoch_us(s.initiated_at) > epoch_us(f.failed_at)
   AND epoch_us(s.initiated_at) <= epoch_us(f.failed_at) + 86400000000
  QUALIFY row_number() OVER (PARTITION BY f.payment_key ORDER BY s.initiated_at, s.payment_key) = 1)
SELECT f.payment_key, f.reservation_id, f.failed_at, c.recovery_payment_key,
       c.recovery_payment_key IS NOT NULL AS recovered,
       (epoch_us(c.initiated_at) - epoch_us(f.failed_at)) / 60000000.0 AS minutes_to_recovery
FROM failed f LEFT JOIN candidates c USING (payment_key)
"""

RESERVATION_PAYMENT_SUMMARY = f"""
WITH {FACT},
current_rows AS (SELECT reservation_id, min(new_status) AS current_status FROM history WHERE is_current GROUP BY 1)
SELECT f.reservation_id, count(*)::BIGINT AS payments,
       count_if(coalesce(final_status = 'succeeded', false))::BIGINT AS succeeded_payments,
       count_if(coalesce(final_status = 'failed', false))::BIGINT AS failed_payments,
       {_REVENUE} AS revenue, min(initiated_at) AS first_payment_at,
       count_if(had_failed_attempt_prior_24h)::BIGINT AS flagged_payments,
       any_value(c.current_status) AS current_status
FROM fact f LEFT JOIN current_rows c USING (reservation_id)
WHERE f.reservation_id IS NOT NULL GROUP BY f.reservation_id
"""

PAYMENT_ATTEMPT_CHAINS = f"""
WITH {FACT},
base AS (SELECT * FROM fact WHERE reservation_id IS NOT NULL AND initiated_at IS NOT NULL),
first_ok AS (
  SELECT reservation_id, initiated_at AS ok_at, payment_key AS ok_key FROM base WHERE final_status = 'succeeded'
  QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY initiated_at, payment_key) = 1),
per_res AS (
  SELECT reservation_id, count(*)::BIGINT AS attempts,
         count_if(coalesce(final_status = 'failed', false))::BIGINT AS failed_attempts,
         min(CASE WHEN final_status = 'failed' THEN initiated_at END) AS first_failure_at
  FROM base GROUP BY 1)
SELECT p.reservation_id, p.attempts, p.failed_attempts,
       (SELECT count(*) FROM base b WHERE b.reservation_id = p.reservation_id AND b.final_status = 'failed'
          AND (o.ok_at IS NULL OR b.initiated_at < o.ok_at
               OR (b.initiated_at = o.ok_at AND b.payment_key < o.ok_key)))::BIGINT
         AS failures_before_first_success,
       p.first_failure_at, o.ok_at AS first_success_at,
       CASE WHEN o.ok_at > p.first_failure_at
            THEN (epoch_us(o.ok_at) - epoch_us(p.first_failure_at)) / 3600000000.0 END AS hours_to_recover
FROM per_res p LEFT JOIN first_ok o USING (reservation_id)
WHERE p.failed_attempts > 0
"""

CHECK_UNIQUE_PAYMENT_IDS = """
SELECT id, count(*)::BIGINT AS occurrences FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHECK_STAGED_NOT_NULL = f"""
WITH {STAGED}
SELECT 'payment_event_id' AS checked_column, payment_event_id, created_at FROM staged WHERE payment_event_id IS NULL
UNION ALL
SELECT 'reservation_id', payment_event_id, created_at FROM staged WHERE reservation_id IS NULL
"""

CHECK_PAYMENT_ID_ASSIGNED = f"""
WITH {STAGED}
SELECT payment_event_id, action, status, created_at FROM staged
WHERE action IS NOT NULL AND action <> 'initiation' AND payment_id IS NULL
"""

CHECK_STAGED_ACCEPTED_VALUES = f"""
WITH {STAGED}
SELECT 'status' AS checked_column, status AS bad_value, count(*)::BIGINT AS row_count FROM staged
WHERE status IS NOT NULL AND status NOT IN ('pending', 'processing', 'succeeded', 'failed', 'refunded') GROUP BY status
UNION ALL
SELECT 'action', action, count(*)::BIGINT FROM staged
WHERE action IS NOT NULL AND action NOT IN ('initiation', 'callback', 'resolution') GROUP BY action
"""

CHECK_NEGATIVE_AMOUNTS = f"WITH {STAGED} SELECT payment_event_id, amount_usd FROM staged WHERE amount_usd < 0"

CHECK_PAYMENT_RESERVATIONS = f"""
WITH {STAGED}, {HISTORY}
SELECT payment_event_id, reservation_id FROM staged s
WHERE reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM history h WHERE h.reservation_id = s.reservation_id)
"""

CHECK_FRESHNESS = """
WITH latest AS (
  SELECT 'bi_events' AS feed, max(loaded_at) AS latest FROM bi_events
  UNION ALL SELECT 'raw_payments', max(updated_at) FROM raw_payments),
aged AS (
  SELECT feed, latest,
         (epoch_us(TIMESTAMPTZ '2026-05-31 00:00:00+00') - epoch_us(latest)) / 3600000000.0 AS age_hours
  FROM latest)
SELECT feed, latest, age_hours,
       CASE WHEN age_hours > 24 THEN 'error' WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END AS status
FROM aged
"""

BY_QUERY = {
    "stage_payment_rows": STAGE_PAYMENT_ROWS,
    "payment_keys": PAYMENT_KEYS,
    "payment_metric_totals": PAYMENT_METRIC_TOTALS,
    "metrics_by_policy_month": METRICS_BY_POLICY_MONTH,
    "metrics_by_method_status_week": METRICS_BY_METHOD_STATUS_WEEK,
    "daily_company_payment_metrics": DAILY_COMPANY_PAYMENT_METRICS,
    "refund_rate_by_company_month": REFUND_RATE_BY_COMPANY_MONTH,
    "top_companies_by_revenue": TOP_COMPANIES_BY_REVENUE,
    "failed_payment_recovery": FAILED_PAYMENT_RECOVERY,
    "reservation_payment_summary": RESERVATION_PAYMENT_SUMMARY,
    "payment_attempt_chains": PAYMENT_ATTEMPT_CHAINS,
    "check_unique_payment_ids": CHECK_UNIQUE_PAYMENT_IDS,
    "check_staged_not_null": CHECK_STAGED_NOT_NULL,
    "check_payment_id_assigned": CHECK_PAYMENT_ID_ASSIGNED,
    "check_staged_accepted_values": CHECK_STAGED_ACCEPTED_VALUES,
    "check_negative_amounts": CHECK_NEGATIVE_AMOUNTS,
    "check_payment_reservations": CHECK_PAYMENT_RESERVATIONS,
    "check_freshness": CHECK_FRESHNESS,
}
