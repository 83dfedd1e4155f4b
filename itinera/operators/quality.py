"""Data-quality checks and test reports.

Each check returns its violating rows and passes when there are none. A
``DataTest`` states a check with a name and a severity; ``data_test_report`` runs
a list of tests and returns one row per test with its violation count and
outcome, reading each table once for all tests that need no other table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from itinera.functions.json import is_json_object, json_field, parse_payload
from itinera.functions.time import MICROS_PER_HOUR, epoch_micros
from itinera.operators.events import first_deliveries, state_events
from itinera.schemas import REQUIRED_EVENT_FIELDS

ERROR = "error"
WARN = "warn"

# Accepted values of the staged payment feed and the reservation history.
PAYMENT_STATUSES = ("pending", "processing", "succeeded", "failed", "refunded")
PAYMENT_ACTIONS = ("initiation", "callback", "resolution")
RESERVATION_STATUSES = ("pending", "approved", "completed", "pending_cancellation", "cancelled")

REPORT_SCHEMA = StructType([StructField("test_name", StringType()), StructField("violations", LongType()),
                            StructField("severity", StringType()), StructField("outcome", StringType())])


# ----------------------------------------------------------------------------- checks


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values found on more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_not_null_where(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Rows meeting ``condition`` whose ``column`` is NULL; a NULL condition never violates."""
    return df.where(F.coalesce(condition, F.lit(False)) & F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Values outside ``values`` (exact match; NULL passes) with the number of rows carrying each."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def check_range(df: DataFrame, column: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    """Rows outside ``[lo, hi]`` (or the open interval); NULL passes."""
    c = F.col(column)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c < lo) if inclusive else (c <= lo))
    if hi is not None:
        cond = cond | ((c > hi) if inclusive else (c >= hi))
    return df.where(cond)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys found on more than one row; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def check_one_current(history: DataFrame, key: str = "reservation_id") -> DataFrame:
    """Keys with zero or several current intervals."""
    return (history.groupBy(key).agg(F.count_if(F.col("is_current")).alias("current_intervals"))
            .where(F.col("current_intervals") != 1))


def check_envelope(events: DataFrame) -> DataFrame:
    """Deliveries missing required envelope fields, with the names of the missing fields in order."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_EVENT_FIELDS]),
                       lambda x: x.isNotNull())
    return (events.select("event_id", "source_service", "received_at", missing.alias("missing_fields"))
            .where(F.size("missing_fields") > 0))


def illegal_transitions(events: DataFrame, matrix: DataFrame) -> DataFrame:
    """Lifecycle transitions the matrix does not allow for their entity type; creations are skipped."""
    moves = state_events(events).where(F.col("previous_status").isNotNull())
    allowed = matrix.select("entity_type", "previous_status", "new_status").distinct()
    bad = moves.join(allowed, ["entity_type", "previous_status", "new_status"], "left_anti")
    return bad.select("event_id", "entity_type", "entity_id", "previous_status", "new_status", "occurred_at")


_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                   r"(Z|[+-][0-9]{2}:?[0-9]{2})?$")


def _type_matches(value: Column, declared: Column) -> Column:
    """TRUE when a present, non-null JSON value has the declared field type (no coercion)."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    as_double = F.try_variant_get(value, "$", "double")
    is_number = kind.rlike(_NUMBER_TYPES)
    whole = kind.rlike(_INTEGER_TYPES) | (is_number & (as_double % F.lit(1.0) == 0))
    return (F.when(declared == "string", kind == "STRING")
            .when(declared == "integer", whole)
            .when(declared == "decimal", is_number)
            .when(declared == "boolean", kind == "BOOLEAN")
            .when(declared == "date", (kind == "STRING") & text.rlike(_DATE_TEXT))
            .when(declared == "timestamp", (kind == "STRING") & text.rlike(_TIMESTAMP_TEXT))
            .otherwise(F.lit(False)))


def check_payload_contract(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Payload problems against the registered contract of each event type and version.

    ``unknown_contract`` and ``invalid_payload`` are reported once per event;
    ``missing`` and ``wrong_type`` once per registered field. The registry is
    grouped into one array of fields per event type and version, and every event
    is judged in a single projection over one parse of its payload.
    """
    rows = first_deliveries(events, "event_name", "schema_version", "payload").where(F.col("event_name").isNotNull())
    registry = (contracts.groupBy("event_name", "schema_version").agg(
        F.collect_list(F.struct("field_path", "field_type", "is_required")).alias("_fields")))
    judged = rows.join(registry, ["event_name", "schema_version"], "left").withColumn("_v", parse_payload("payload"))
    v = F.col("_v")

    def field_problem(field):
        value = json_field(v, field["field_path"])
        absent = value.isNull() | (F.schema_of_variant(value) == "VOID")
        problem = (F.when(absent & field["is_required"], F.lit("missing"))
                   .when(~absent & ~_type_matches(value, field["field_type"]), F.lit("wrong_type")))
        return F.struct(field["field_path"].alias("field_path"), problem.alias("problem"))

    def whole(problem: str):
        return F.array(F.struct(F.lit(None).cast("string").alias("field_path"), F.lit(problem).alias("problem")))

    problems = (F.when(F.col("_fields").isNull(), whole("unknown_contract"))
                .when(~is_json_object(v), whole("invalid_payload"))
                .otherwise(F.filter(F.transform("_fields", field_problem), lambda p: p["problem"].isNotNull())))
    return (judged.select("event_id", "event_name", "schema_version", F.explode(problems).alias("_p"))
            .select("event_id", "event_name", "schema_version", "_p.field_path", "_p.problem"))


def unregistered_payload_fields(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Top-level payload fields that the contract of their event type and version does not register.

    Unregistered fields pass the contract check; this reports them, per event
    type, version and field, so producers adding fields before the contract
    is updated are seen early. Events without a contract or with a payload that
    is not a JSON object are left to ``check_payload_contract``.
    """
    rows = (first_deliveries(events, "event_name", "occurred_at", "schema_version", "payload")
            .where(F.col("event_name").isNotNull()))
    registered = contracts.select("event_name", "schema_version",
                                  F.regexp_extract("field_path", r"^\$\.([^.\[]+)", 1).alias("field_name")).distinct()
    versions = (registered.select("event_name", "schema_version").distinct())
    objects = (rows.join(versions, ["event_name", "schema_version"], "left_semi")
               .where(is_json_object(parse_payload("payload"))))
    fields = objects.select("event_name", "schema_version", "occurred_at",
                            F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("field_name"))
    extra = fields.join(registered, ["event_name", "schema_version", "field_name"], "left_anti")
    return extra.groupBy("event_name", "schema_version", "field_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("occurred_at").alias("first_seen"))


def check_freshness(feeds: dict[str, tuple[DataFrame, str]], as_of: dt.datetime, warn_after: dt.timedelta,
                    error_after: dt.timedelta) -> DataFrame:
    """Latest timestamp and age per feed against an explicit ``as_of``; the wall clock is never read."""
    as_of_micros = _epoch_micros_literal(as_of)
    warn_h = warn_after.total_seconds() / 3600.0
    error_h = error_after.total_seconds() / 3600.0
    parts = []
    for name, (df, column) in feeds.items():
        latest = df.agg(F.max(column).alias("latest"))
        age = (F.lit(as_of_micros) - epoch_micros("latest")) / F.lit(float(MICROS_PER_HOUR))
        parts.append(latest.select(F.lit(name).alias("feed"), "latest", age.alias("age_hours")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("age_hours") > error_h, "error").when(F.col("age_hours") > warn_h, "warn")
              .otherwise("pass"))
    return out.withColumn("status", status)


def _epoch_micros_literal(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


# ----------------------------------------------------------------------------- tests and reports


@dataclass(frozen=True)
class DataTest:
    """A named check with a severity.

    Tests of one table that need no other table are counted together, in one
    pass. For a row-level test, ``row_condition`` marks the violating rows. For a
    grouped test, ``key`` names the group that a row belongs to (NULL: none),
    ``amount`` what the row adds to it, and ``violates`` tells from a group's sum
    whether it is a violation. Any other test builds its ``violations`` as rows.
    """

    name: str
    table: str
    severity: str = ERROR
    row_condition: Callable[[], Column] | None = None
    key: Callable[[], Column] | None = None
    amount: Callable[[], Column] = lambda: F.lit(1)
    violates: Callable[[Column], Column] = lambda total: total > 1
    violations: Callable[[dict[str, DataFrame]], DataFrame] | None = None

    def entry(self) -> Column:
        """What a row brings to this test: its group and amount, or NULL."""
        if self.key is None:
            key, takes_part, amount = F.lit(None), F.coalesce(self.row_condition(), F.lit(False)), F.lit(1)
        else:
            key, amount = self.key(), self.amount()
            takes_part = key.isNotNull()
        return F.when(takes_part, F.struct(F.lit(self.name).alias("test"), key.cast("string").alias("key"),
                                           F.coalesce(amount.cast("long"), F.lit(0)).alias("amount")))

    def count(self) -> Column:
        """The number of violations among the groups, each with its ``total``."""
        found = F.col("total") if self.key is None else self.violates(F.col("total")).cast("long")
        return F.coalesce(F.sum(F.when(F.col("test") == self.name, found)), F.lit(0))


def not_null_test(name: str, table: str, column: str, severity: str = ERROR) -> DataTest:
    return DataTest(name, table, severity, row_condition=lambda: F.col(column).isNull())


def range_test(name: str, table: str, column: str, lo, severity: str = ERROR) -> DataTest:
    return DataTest(name, table, severity, row_condition=lambda: F.col(column) < lo)


def unique_test(name: str, table: str, column: str, severity: str = ERROR) -> DataTest:
    return DataTest(name, table, severity, key=lambda: F.col(column))


def unique_combination_test(name: str, table: str, columns: Sequence[str], severity: str = ERROR) -> DataTest:
    """NULLs are equal to each other; they are left out of the JSON text that names the group."""
    return DataTest(name, table, severity, key=lambda: F.to_json(F.struct(*columns)))


def accepted_values_test(name: str, table: str, column: str, values: Sequence, severity: str = ERROR) -> DataTest:
    return DataTest(name, table, severity, key=lambda: F.when(~F.col(column).isin(list(values)), F.col(column)),
                    violates=lambda total: total > 0)


def _outcome(severity: Column) -> Column:
    return F.when(F.col("violations") == 0, F.lit("pass")).otherwise(severity)


def data_test_report(tables: dict[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """One row per test: ``test_name``, ``violations``, ``severity``, ``outcome``.

    Each table is read once for all tests that concern it alone: a row becomes
    one entry for each test it matters to, and entries are summed up by test and
    group, first within each task.
    """
    def named(counts: DataFrame, some: Sequence[DataTest]) -> DataFrame:
        rows = [F.struct(F.lit(t.name).alias("test_name"), F.col(f"c{i}").cast("bigint").alias("violations"),
                         F.lit(t.severity).alias("severity")) for i, t in enumerate(some)]
        return counts.select(F.inline(F.array(*rows)))

    parts: list[DataFrame] = []
    for table in dict.fromkeys(t.table for t in tests):
        own = [t for t in tests if t.table == table and t.violations is None]
        if own:
            entries = F.array_compact(F.array(*[t.entry() for t in own]))
            groups = (tables[table].select(F.inline(entries)).groupBy("test", "key")
                      .agg(F.sum("amount").alias("total")))
            parts.append(named(groups.agg(*[t.count().alias(f"c{i}") for i, t in enumerate(own)]), own))
    for t in tests:
        if t.violations is not None:
            parts.append(named(t.violations(tables).agg(F.count(F.lit(1)).alias("c0")), [t]))
    return (reduce(DataFrame.unionByName, parts).withColumn("outcome", _outcome(F.col("severity")))
            .select("test_name", "violations", "severity", "outcome"))


def collected_report(spark: SparkSession, rows: Sequence) -> DataFrame:
    """A report DataFrame from collected report rows (one row per test; bounded by the test list)."""
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)


def report_failed(rows: Sequence) -> bool:
    """A run fails when any test's outcome is ``error``; ``warn`` outcomes never fail it."""
    return any(r["outcome"] == ERROR for r in rows)


# ----------------------------------------------------------------------------- declared test suites


def source_tests() -> list[DataTest]:
    """Tests on the raw feeds, run before any model is built."""
    return [
        unique_test("unique_raw_payments_id", "raw_payments", "id"),
        not_null_test("not_null_raw_payments_id", "raw_payments", "id"),
        not_null_test("not_null_raw_payments_reservation_id", "raw_payments", "reservation_id"),
        not_null_test("not_null_raw_reservations_reservation_id", "raw_reservations", "reservation_id"),
        not_null_test("not_null_raw_reservations_snapshot_date", "raw_reservations", "snapshot_date"),
        unique_combination_test("unique_combination_raw_reservations_reservation_id_snapshot_date",
                                "raw_reservations", ["reservation_id", "snapshot_date"]),
    ]


def payment_id_unassigned(staged: DataFrame) -> DataFrame:
    """Staged interactions other than initiations that still lack a provider payment id."""
    return check_not_null_where(staged, "payment_id", F.col("action") != "initiation")


def staging_tests() -> list[DataTest]:
    """Tests on staged payments and the reservation history."""
    return [
        unique_test("unique_stg_payments_payment_event_id", "stg_payments", "payment_event_id"),
        not_null_test("not_null_stg_payments_payment_event_id", "stg_payments", "payment_event_id"),
        not_null_test("not_null_stg_payments_reservation_id", "stg_payments", "reservation_id"),
        DataTest("relationships_stg_payments_reservation_id", "stg_payments", WARN,
                 violations=lambda t: check_relationship(t["stg_payments"], "reservation_id",
                                                         t["stg_reservations"], "reservation_id")),
        accepted_values_test("accepted_values_stg_payments_status", "stg_payments", "status", PAYMENT_STATUSES),
        accepted_values_test("accepted_values_stg_payments_action", "stg_payments", "action", PAYMENT_ACTIONS),
        range_test("accepted_range_stg_payments_amount_usd", "stg_payments", "amount_usd", 0),
        DataTest("not_null_where_stg_payments_payment_id", "stg_payments", WARN,
                 row_condition=lambda: F.coalesce(F.col("action") != "initiation", F.lit(False))
                 & F.col("payment_id").isNull()),
        not_null_test("not_null_stg_reservations_reservation_id", "stg_reservations", "reservation_id"),
        not_null_test("not_null_stg_reservations_new_status", "stg_reservations", "new_status"),
        not_null_test("not_null_stg_reservations_valid_from", "stg_reservations", "valid_from"),
        not_null_test("not_null_stg_reservations_is_current", "stg_reservations", "is_current"),
        accepted_values_test("accepted_values_stg_reservations_new_status", "stg_reservations", "new_status",
                             RESERVATION_STATUSES),
        accepted_values_test("accepted_values_stg_reservations_is_current", "stg_reservations", "is_current",
                             (True, False)),
        unique_combination_test("unique_combination_stg_reservations_reservation_id_valid_from",
                                "stg_reservations", ["reservation_id", "valid_from"]),
    ]


def fact_tests() -> list[DataTest]:
    """Tests on the payment fact."""
    return [
        unique_test("unique_payment_key", "fct_payments", "payment_key"),
        not_null_test("not_null_payment_key", "fct_payments", "payment_key"),
        not_null_test("not_null_reservation_id", "fct_payments", "reservation_id"),
        not_null_test("not_null_final_status", "fct_payments", "final_status"),
        not_null_test("not_null_is_unresolved", "fct_payments", "is_unresolved"),
        not_null_test("not_null_had_failed_attempt_prior_24h", "fct_payments", "had_failed_attempt_prior_24h"),
        accepted_values_test("accepted_values_final_status", "fct_payments", "final_status", PAYMENT_STATUSES),
        range_test("accepted_range_amount_usd", "fct_payments", "amount_usd", 0),
        accepted_values_test("accepted_values_had_failed_attempt_prior_24h", "fct_payments",
                             "had_failed_attempt_prior_24h", (True, False)),
    ]


def singular_tests() -> list[DataTest]:
    """Invariants written as their own queries."""
    return [DataTest("assert_one_current_interval_per_reservation", "stg_reservations",
                     key=lambda: F.to_json(F.struct("reservation_id")), amount=lambda: F.col("is_current").cast("int"),
                     violates=lambda total: total != 1)]
