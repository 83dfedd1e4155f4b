"""Pinned schemas of the raw feeds and derived tables; nothing is inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(38, 9)


def _schema(spec: str) -> StructType:
    types = {
        "string": StringType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "timestamp": TimestampType(),
        "date": DateType(),
        "boolean": BooleanType(),
        "money": MONEY,
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


BI_EVENTS = _schema(
    "event_id string, event_domain string, event_name string, entity_type string, "
    "entity_id string, subject_user_id string, correlation_id string, actor_type string, "
    "actor_id string, previous_status string, new_status string, occurred_at timestamp, "
    "received_at timestamp, loaded_at timestamp, sequence_number bigint, source_service string, "
    "environment string, schema_version bigint, payload string"
)
EVENT_COLUMNS = BI_EVENTS.fieldNames()

# The envelope fields every delivery must carry, in reporting order.
REQUIRED_EVENT_FIELDS = ("event_id", "event_domain", "event_name", "entity_type", "entity_id", "occurred_at")

RAW_PAYMENTS = _schema(
    "id string, payment_id string, reservation_id string, action string, status string, "
    "amount_usd double, payment_method string, payment_policy string, created_at timestamp, "
    "updated_at timestamp"
)

RAW_RESERVATIONS = _schema(
    "reservation_id string, status string, company_id string, traveler_id string, "
    "amount_usd double, snapshot_date date"
)

SERVICE_STATES = _schema(
    "entity_id string, entity_type string, status string, status_updated_at timestamp, source_system string"
)

ALLOWED_TRANSITIONS = _schema("entity_type string, previous_status string, new_status string")

PAYLOAD_CONTRACTS = _schema(
    "event_name string, schema_version bigint, field_path string, field_type string, is_required boolean"
)

STAGED_PAYMENTS = _schema(
    "payment_event_id string, payment_id string, reservation_id string, action string, status string, "
    "amount_usd money, payment_method string, payment_policy string, created_at timestamp, updated_at timestamp"
)
STAGED_COLUMNS = STAGED_PAYMENTS.fieldNames()

RESERVATION_HISTORY = _schema(
    "reservation_id string, previous_status string, new_status string, valid_from date, valid_to date, "
    "is_current boolean, company_id string, traveler_id string, amount_usd money"
)

PAYMENT_FACT = _schema(
    "payment_key string, reservation_id string, company_id string, final_status string, final_action string, "
    "amount_usd money, payment_method string, payment_policy string, initiated_at timestamp, "
    "resolved_at timestamp, is_unresolved boolean, had_failed_attempt_prior_24h boolean"
)
FACT_COLUMNS = PAYMENT_FACT.fieldNames()

TABLE_SCHEMAS = {
    "bi_events": BI_EVENTS,
    "raw_payments": RAW_PAYMENTS,
    "raw_reservations": RAW_RESERVATIONS,
    "service_states": SERVICE_STATES,
    "allowed_transitions": ALLOWED_TRANSITIONS,
    "payload_contracts": PAYLOAD_CONTRACTS,
}
