"""Reference SQL (DuckDB dialect) for the event-log questions, over views named after the tables.

Each constant states what one job in ``event_jobs`` returns; tests run both
and compare the results as multisets.
"""

_REQUIRED = ("event_id IS NOT NULL AND event_domain IS NOT NULL AND event_name IS NOT NULL "
             "AND entity_type IS NOT NULL AND entity_id IS NOT NULL AND occurred_at IS NOT NULL")


def first_delivery(*columns: str) -> str:
    """Keep each event's first delivery; among equal ones, the one with the smallest ``columns``."""
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in columns)
    return ("QUALIFY row_number() OVER (PARTITION BY event_id "
            f"ORDER BY received_at ASC NULLS FIRST, loaded_at ASC NULLS FIRST, {ties}) = 1")


_FIRST_DELIVERY = first_delivery(
    "event_domain", "event_name", "entity_type", "entity_id", "subject_user_id", "correlation_id", "actor_type",
    "actor_id", "previous_status", "new_status", "occurred_at", "sequence_number", "source_service", "environment",
    "schema_version", "payload")
_FIRST_STATE = first_delivery("event_name", "entity_type", "entity_id", "previous_status", "new_status", "occurred_at",
                              "sequence_number", "source_service", "payload")
_EVENT_ORDER = "occurred_at ASC, sequence_number ASC NULLS FIRST, event_id ASC"

DEDUPED = f"deduped AS (SELECT * FROM bi_events {_FIRST_DELIVERY})"
STATE_EVENTS = (f"state_events AS (SELECT * FROM bi_events WHERE {_REQUIRED} AND environment = 'prod' "
                f"AND new_status IS NOT NULL {_FIRST_STATE})")
CURRENT_STATE = (f"current_state AS (SELECT entity_type, entity_id, new_status AS current_status, "
                 f"occurred_at AS status_since FROM state_events QUALIFY row_number() OVER ("
                 f"PARTITION BY entity_type, entity_id ORDER BY occurred_at DESC, sequence_number DESC NULLS LAST, "
                 f"event_id DESC) = 1)")
JOURNEY_EVENTS = (f"journey_events AS (SELECT * FROM bi_events WHERE correlation_id IS NOT NULL "
                  f"AND occurred_at IS NOT NULL {_FIRST_DELIVERY})")


def json_scalar(path: str, payload: str = "payload") -> str:
    """A JSON scalar as text; NULL for objects, arrays, JSON null, absent fields and invalid JSON."""
    return (f"CASE WHEN json_valid({payload}) THEN CASE WHEN json_type({payload}, '{path}') "
            f"NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN {payload}->>'{path}' END END")


def json_text(path: str, payload: str = "payload") -> str:
    """The content of a JSON string; NULL for any other type."""
    return (f"CASE WHEN json_valid({payload}) THEN CASE WHEN json_type({payload}, '{path}') = 'VARCHAR' "
            f"THEN {payload}->>'{path}' END END")


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1000000.0)"


DEDUP_EVENTS = f"SELECT * FROM bi_events {_FIRST_DELIVERY}"

PROD_LIFECYCLE_EVENTS = "SELECT * FROM bi_events WHERE environment = 'prod' AND new_status IS NOT NULL"

EVENT_CURRENT_STATE = f"WITH {STATE_EVENTS}, {CURRENT_STATE} SELECT * FROM current_state"

EVENT_CHAIN_GAPS = f"""
WITH {STATE_EVENTS},
ordered AS (
  SELECT *, lag(new_status) OVER (PARTITION BY entity_type, entity_id ORDER BY {_EVENT_ORDER}) AS expected
  FROM state_events)
SELECT entity_type, entity_id, event_id, event_name, occurred_at,
       expected AS expected_previous_status, previous_status AS claimed_previous_status
FROM ordered
WHERE expected IS NOT NULL AND previous_status IS DISTINCT FROM expected
"""

JOURNEY_STEPS = f"""
WITH {JOURNEY_EVENTS}
SELECT correlation_id,
       CAST(row_number() OVER (PARTITION BY correlation_id ORDER BY {_EVENT_ORDER}) AS INTEGER) AS step_no,
       occurred_at, event_domain, event_name, entity_type, entity_id, source_service, actor_type,
       {json_scalar('$.amount_usd')} AS amount_usd
FROM journey_events
"""

JOURNEY_SUMMARIES = f"""
WITH journey_events AS (
  SELECT * FROM bi_events WHERE correlation_id IS NOT NULL AND occurred_at IS NOT NULL
  {first_delivery('event_name', 'subject_user_id', 'correlation_id', 'occurred_at', 'sequence_number',
                  'source_service')}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY correlation_id ORDER BY {_EVENT_ORDER}) AS step_no
  FROM journey_events)
SELECT correlation_id,
       max(CASE WHEN step_no = 1 THEN subject_user_id END) AS subject_user_id,
       min(occurred_at) AS started_at,
       max(occurred_at) AS ended_at,
       count(*)::BIGINT AS event_count,
       {seconds('min(occurred_at)', 'max(occurred_at)')} AS duration_seconds,
       list(event_name ORDER BY step_no) AS steps,
       coalesce(list_sort(list(DISTINCT source_service) FILTER (WHERE source_service IS NOT NULL)),
                []::VARCHAR[]) AS services
FROM numbered
GROUP BY correlation_id
"""

BOOKING_FUNNEL = f"""
WITH base AS (
  SELECT * FROM bi_events
  WHERE {_REQUIRED} AND correlation_id IS NOT NULL AND environment = 'prod'
  {first_delivery('event_name', 'correlation_id', 'occurred_at', 'sequence_number')}),
ordered AS (
  SELECT correlation_id, event_name,
         row_number() OVER (PARTITION BY correlation_id ORDER BY {_EVENT_ORDER}) AS pos
  FROM base),
p1 AS (SELECT correlation_id, min(pos) AS p FROM ordered WHERE event_name = 'search_performed' GROUP BY 1),
p2 AS (SELECT o.correlation_id, min(o.pos) AS p FROM ordered o JOIN p1 USING (correlation_id)
       WHERE o.event_name = 'search_result_clicked' AND o.pos > p1.p GROUP BY 1),
p3 AS (SELECT o.correlation_id, min(o.pos) AS p FROM ordered o JOIN p2 USING (correlation_id)
       WHERE o.event_name = 'booking_approved' AND o.pos > p2.p GROUP BY 1),
p4 AS (SELECT o.correlation_id, min(o.pos) AS p FROM ordered o JOIN p3 USING (correlation_id)
       WHERE o.event_name = 'payment_charged' AND o.pos > p3.p GROUP BY 1),
c AS (SELECT (SELECT count(*) FROM p1) AS c1, (SELECT count(*) FROM p2) AS c2,
             (SELECT count(*) FROM p3) AS c3, (SELECT count(*) FROM p4) AS c4)
SELECT 1::INTEGER AS step_no, 'search_performed' AS event_name, c1::BIGINT AS journeys_reached,
       NULL::DOUBLE AS conversion_from_previous FROM c
UNION ALL SELECT 2, 'search_result_clicked', c2, CASE WHEN c1 > 0 THEN c2 / c1 END FROM c
UNION ALL SELECT 3, 'booking_approved', c3, CASE WHEN c2 > 0 THEN c3 / c2 END FROM c
UNION ALL SELECT 4, 'payment_charged', c4, CASE WHEN c3 > 0 THEN c4 / c3 END FROM c
"""

INGESTION_LAG = f"""
WITH deduped AS (SELECT * FROM bi_events {first_delivery('occurred_at', 'source_service')}),
lags AS (
  SELECT source_service, received_at,
         {seconds('occurred_at', 'received_at')} AS r,
         {seconds('received_at', 'loaded_at')} AS l
  FROM deduped WHERE occurred_at IS NOT NULL)
SELECT source_service, count(*)::BIGINT AS events,
       avg(r) AS avg_receive_lag_seconds, max(r) AS max_receive_lag_seconds,
       avg(l) AS avg_load_lag_seconds, max(l) AS max_load_lag_seconds,
       count_if(coalesce(r > 3600, false))::BIGINT AS late_events,
       count_if(coalesce(received_at IS NULL, false))::BIGINT AS missing_received
FROM lags GROUP BY source_service
"""

DAILY_EVENT_VOLUME = f"""
WITH per_event AS (
  SELECT {utc_date('occurred_at')} AS event_date, event_domain, environment, event_id, count(*) AS n
  FROM bi_events WHERE occurred_at IS NOT NULL GROUP BY ALL)
SELECT event_date, event_domain, environment, sum(n)::BIGINT AS deliveries, count(*)::BIGINT AS distinct_events,
       count_if(coalesce(n > 1, false))::BIGINT AS replayed_events
FROM per_event GROUP BY ALL
"""

CHARGE_AMOUNTS = f"""
SELECT event_id, occurred_at, {json_scalar('$.reservation_id')} AS reservation_id,
       {json_scalar('$.amount_usd')} AS amount_usd
FROM bi_events WHERE event_name = 'payment_charged'
"""

_PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_UTC_DATETIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-]00:?00)?"
_ISO_DATETIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"

PROMOTE_PAYMENT_FIELDS = f"""
SELECT event_id, event_name, occurred_at, schema_version,
       {json_text('$.reservation_id')} AS reservation_id,
       CASE WHEN json_valid(payload) THEN
         CASE WHEN json_type(payload, '$.amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(payload->>'$.amount_usd' AS DECIMAL(38, 9))
              WHEN json_type(payload, '$.amount_usd') = 'VARCHAR'
                   AND regexp_full_match(payload->>'$.amount_usd', '{_PLAIN_DECIMAL}')
                THEN CAST(payload->>'$.amount_usd' AS DECIMAL(38, 9)) END END AS amount_usd,
       {json_text('$.payment_method')} AS payment_method,
       {json_text('$.payment_policy')} AS payment_policy,
       {json_text('$.provider')} AS provider,
       {json_text('$.currency')} AS currency,
       CASE WHEN regexp_full_match({json_text('$.booking_created_at')}, '{_UTC_DATETIME}')
            THEN try_cast({json_text('$.booking_created_at')} AS TIMESTAMPTZ) END AS booking_created_at
FROM bi_events WHERE event_domain = 'payment'
"""

PAYMENT_RETRIES = f"""
WITH {STATE_EVENTS},
ordered AS (
  SELECT *, max(CASE WHEN new_status = 'failed' THEN occurred_at END) OVER (
           PARTITION BY entity_id ORDER BY {_EVENT_ORDER}
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS failed_at
  FROM state_events WHERE entity_type = 'payment')
SELECT entity_id, event_id, occurred_at AS retried_at, failed_at,
       {seconds('failed_at', 'occurred_at')} AS seconds_since_failure,
       coalesce({seconds('failed_at', 'occurred_at')} <= 86400, false) AS within_24h
FROM ordered WHERE previous_status = 'failed' AND new_status = 'processing'
"""

TIME_IN_STATUS_EVENTS = f"""
WITH {STATE_EVENTS},
stays AS (
  SELECT entity_type, new_status,
         {seconds('occurred_at', f'lead(occurred_at) OVER (PARTITION BY entity_type, entity_id ORDER BY {_EVENT_ORDER})')}
           AS stay
  FROM state_events)
SELECT entity_type, new_status AS status, count(*)::BIGINT AS stays, count(stay)::BIGINT AS closed_stays,
       avg(stay) AS avg_seconds, max(stay) AS max_seconds
FROM stays GROUP BY ALL
"""

APPROVAL_LATENCY_BY_GROUP = f"""
WITH {STATE_EVENTS},
bookings AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY {_EVENT_ORDER}) AS pos
  FROM state_events WHERE entity_type = 'booking'),
req AS (
  SELECT entity_id, pos, occurred_at, payload FROM bookings WHERE new_status = 'requested'
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY pos) = 1),
appr AS (
  SELECT b.entity_id, b.occurred_at FROM bookings b JOIN req r USING (entity_id)
  WHERE b.new_status = 'approved' AND b.pos > r.pos
  QUALIFY row_number() OVER (PARTITION BY b.entity_id ORDER BY b.pos) = 1),
pairs AS (
  SELECT {json_text('$.approver_group', 'r.payload')} AS approver_group,
         {seconds('r.occurred_at', 'a.occurred_at')} AS latency
  FROM req r JOIN appr a USING (entity_id))
SELECT approver_group, count(*)::BIGINT AS approved_bookings, avg(latency) AS avg_latency_seconds,
       max(latency) AS max_latency_seconds
FROM pairs GROUP BY approver_group
"""

LINK_CHARGES_TO_BOOKINGS = f"""
WITH {DEDUPED},
base AS (SELECT * FROM deduped WHERE {_REQUIRED} AND environment = 'prod'),
charges AS (
  SELECT event_id, entity_id AS payment_entity_id, {json_text('$.reservation_id')} AS reservation_id,
         {json_text('$.payment_policy')} AS payment_policy, occurred_at AS charged_at
  FROM base WHERE event_name = 'payment_charged'),
starts AS (SELECT entity_id, min(occurred_at) AS booking_started_at FROM base WHERE entity_type = 'booking' GROUP BY 1)
SELECT c.event_id, c.payment_entity_id, c.reservation_id, c.payment_policy, c.charged_at, s.booking_started_at,
       (epoch_us(c.charged_at) - epoch_us(s.booking_started_at)) / 3600000000.0 AS delay_hours
FROM charges c LEFT JOIN starts s ON s.entity_id = c.reservation_id
"""

DESTINATION_SEARCH_DEMAND = f"""
WITH {DEDUPED},
searches AS (
  SELECT CAST(date_trunc('week', timezone('UTC', occurred_at)) AS DATE) AS week,
         {json_text('$.destination')} AS destination, subject_user_id
  FROM deduped
  WHERE event_name = 'search_performed' AND occurred_at IS NOT NULL AND environment = 'prod')
SELECT week, destination, count(*)::BIGINT AS searches, count(DISTINCT subject_user_id)::BIGINT AS travelers
FROM searches WHERE destination IS NOT NULL GROUP BY ALL
"""

TOP_HOTELS_BY_CLICKS = f"""
WITH {DEDUPED},
base AS (SELECT * FROM deduped WHERE {_REQUIRED} AND environment = 'prod'),
clicks AS (
  SELECT entity_id AS hotel_id, count(*) AS clicks FROM base
  WHERE event_name = 'search_result_clicked' AND entity_type = 'hotel' GROUP BY 1),
started AS (
  SELECT hotel_id, count(*) AS bookings FROM (
    SELECT {json_text('$.hotel_id')} AS hotel_id FROM base WHERE event_name = 'booking_initialized')
  WHERE hotel_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, hotel_id ASC) AS INTEGER) AS click_rank, hotel_id,
       clicks::BIGINT AS clicks, coalesce(bookings, 0)::BIGINT AS bookings,
       coalesce(bookings, 0)::DOUBLE / clicks AS bookings_per_click
FROM clicks LEFT JOIN started USING (hotel_id)
QUALIFY click_rank <= 20
"""

RECONCILE_ENTITY_STATES = f"""
WITH {STATE_EVENTS}, {CURRENT_STATE}
SELECT coalesce(d.entity_type, t.entity_type) AS entity_type, coalesce(d.entity_id, t.entity_id) AS entity_id,
       CASE WHEN d.entity_id IS NULL THEN 'missing_in_log'
            WHEN t.entity_id IS NULL THEN 'missing_in_source'
            ELSE 'status_mismatch' END AS mismatch,
       d.current_status AS derived_status, t.status AS source_status,
       d.status_since AS derived_since, t.status_updated_at AS source_since
FROM current_state d FULL OUTER JOIN service_states t
  ON d.entity_type = t.entity_type AND d.entity_id = t.entity_id
WHERE d.entity_id IS NULL OR t.entity_id IS NULL OR d.current_status IS DISTINCT FROM t.status
"""

CHECK_ENVELOPE = """
SELECT event_id, source_service, received_at,
       list_filter([CASE WHEN event_id IS NULL THEN 'event_id' END,
                    CASE WHEN event_domain IS NULL THEN 'event_domain' END,
                    CASE WHEN event_name IS NULL THEN 'event_name' END,
                    CASE WHEN entity_type IS NULL THEN 'entity_type' END,
                    CASE WHEN entity_id IS NULL THEN 'entity_id' END,
                    CASE WHEN occurred_at IS NULL THEN 'occurred_at' END], lambda x: x IS NOT NULL) AS missing_fields
FROM bi_events
WHERE event_id IS NULL OR event_domain IS NULL OR event_name IS NULL OR entity_type IS NULL
   OR entity_id IS NULL OR occurred_at IS NULL
"""

ILLEGAL_TRANSITIONS = f"""
WITH {STATE_EVENTS}
SELECT event_id, entity_type, entity_id, previous_status, new_status, occurred_at
FROM state_events s
WHERE previous_status IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM allowed_transitions a
  WHERE a.entity_type = s.entity_type AND a.previous_status = s.previous_status AND a.new_status = s.new_status)
"""

_DATE_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

CHECK_PAYLOAD_CONTRACT = f"""
WITH {DEDUPED},
named AS (SELECT * FROM deduped WHERE event_name IS NOT NULL),
versions AS (SELECT DISTINCT event_name, schema_version FROM payload_contracts),
known AS (
  SELECT n.*, v.event_name IS NOT NULL AS has_contract,
         CASE WHEN json_valid(n.payload) THEN json_type(n.payload) = 'OBJECT' ELSE false END AS is_object
  FROM named n LEFT JOIN versions v ON n.event_name = v.event_name AND n.schema_version = v.schema_version),
fields AS (
  SELECT k.event_id, k.event_name, k.schema_version, c.field_path, c.field_type, c.is_required,
         json_type(k.payload, c.field_path) AS t, k.payload ->> c.field_path AS txt
  FROM known k JOIN payload_contracts c ON k.event_name = c.event_name AND k.schema_version = c.schema_version
  WHERE k.has_contract AND k.is_object),
judged AS (
  SELECT *, CASE
      WHEN (t IS NULL OR t = 'NULL') AND is_required THEN 'missing'
      WHEN t IS NULL OR t = 'NULL' THEN NULL
      WHEN field_type = 'string' AND t = 'VARCHAR' THEN NULL
      WHEN field_type = 'integer' AND (t IN ('BIGINT', 'UBIGINT')
           OR (t = 'DOUBLE' AND floor(txt::DOUBLE) = txt::DOUBLE)) THEN NULL
      WHEN field_type = 'decimal' AND t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
      WHEN field_type = 'boolean' AND t = 'BOOLEAN' THEN NULL
      WHEN field_type = 'date' AND t = 'VARCHAR' AND regexp_full_match(txt, '{_DATE_TEXT}') THEN NULL
      WHEN field_type = 'timestamp' AND t = 'VARCHAR' AND regexp_full_match(txt, '{_ISO_DATETIME}') THEN NULL
      ELSE 'wrong_type' END AS problem
  FROM fields)
SELECT event_id, event_name, schema_version, NULL::VARCHAR AS field_path, 'unknown_contract' AS problem
FROM known WHERE NOT has_contract
UNION ALL
SELECT event_id, event_name, schema_version, NULL::VARCHAR, 'invalid_payload' FROM known
WHERE has_contract AND NOT is_object
UNION ALL
SELECT event_id, event_name, schema_version, field_path, problem FROM judged WHERE problem IS NOT NULL
"""

STUCK_BOOKINGS = f"""
WITH {STATE_EVENTS}, {CURRENT_STATE}
SELECT entity_id AS reservation_id, current_status, status_since,
       (epoch_us(TIMESTAMPTZ '2026-05-31 00:00:00+00') - epoch_us(status_since)) / 3600000000.0 AS hours_waiting
FROM current_state
WHERE entity_type = 'booking' AND current_status IN ('requested', 'pending_cancellation')
  AND (epoch_us(TIMESTAMPTZ '2026-05-31 00:00:00+00') - epoch_us(status_since)) / 3600000000.0 > 48
"""

UNREGISTERED_PAYLOAD_FIELDS = f"""
WITH {DEDUPED},
registered AS (
  SELECT DISTINCT event_name, schema_version, regexp_extract(field_path, '^\\$\\.([^.\\[]+)', 1) AS field_name
  FROM payload_contracts),
objects AS (
  SELECT d.* FROM deduped d
  WHERE d.event_name IS NOT NULL
    AND EXISTS (SELECT 1 FROM registered r WHERE r.event_name = d.event_name AND r.schema_version = d.schema_version)
    AND CASE WHEN json_valid(d.payload) THEN json_type(d.payload) = 'OBJECT' ELSE false END),
fields AS (SELECT DISTINCT event_id, event_name, schema_version, occurred_at, unnest(json_keys(payload)) AS field_name
           FROM objects)
SELECT f.event_name, f.schema_version, f.field_name, count(*)::BIGINT AS deliveries, min(f.occurred_at) AS first_seen
FROM fields f
WHERE NOT EXISTS (SELECT 1 FROM registered r WHERE r.event_name = f.event_name AND r.schema_version = f.schema_version
                  AND r.field_name = f.field_name)
GROUP BY ALL
"""

SCHEMA_VERSION_MIX = f"""
WITH deduped AS (SELECT * FROM bi_events {first_delivery('event_name', 'occurred_at', 'schema_version')}),
counts AS (
  SELECT CAST(date_trunc('week', timezone('UTC', occurred_at)) AS DATE) AS week, event_name, schema_version,
         count(*)::BIGINT AS events
  FROM deduped WHERE event_name IS NOT NULL AND occurred_at IS NOT NULL GROUP BY ALL)
SELECT week, event_name, schema_version, events,
       events::DOUBLE / sum(events) OVER (PARTITION BY week, event_name) AS share
FROM counts
"""

BY_QUERY = {
    "dedup_events": DEDUP_EVENTS,
    "prod_lifecycle_events": PROD_LIFECYCLE_EVENTS,
    "event_current_state": EVENT_CURRENT_STATE,
    "event_chain_gaps": EVENT_CHAIN_GAPS,
    "journey_steps": JOURNEY_STEPS,
    "journey_summaries": JOURNEY_SUMMARIES,
    "booking_funnel": BOOKING_FUNNEL,
    "ingestion_lag": INGESTION_LAG,
    "daily_event_volume": DAILY_EVENT_VOLUME,
    "charge_amounts": CHARGE_AMOUNTS,
    "promote_payment_fields": PROMOTE_PAYMENT_FIELDS,
    "payment_retries": PAYMENT_RETRIES,
    "time_in_status_events": TIME_IN_STATUS_EVENTS,
    "approval_latency_by_group": APPROVAL_LATENCY_BY_GROUP,
    "link_charges_to_bookings": LINK_CHARGES_TO_BOOKINGS,
    "destination_search_demand": DESTINATION_SEARCH_DEMAND,
    "top_hotels_by_clicks": TOP_HOTELS_BY_CLICKS,
    "reconcile_entity_states": RECONCILE_ENTITY_STATES,
    "check_envelope": CHECK_ENVELOPE,
    "illegal_transitions": ILLEGAL_TRANSITIONS,
    "check_payload_contract": CHECK_PAYLOAD_CONTRACT,
    "stuck_bookings": STUCK_BOOKINGS,
    "schema_version_mix": SCHEMA_VERSION_MIX,
    "unregistered_payload_fields": UNREGISTERED_PAYLOAD_FIELDS,
}
