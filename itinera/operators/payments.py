"""Payment staging and the payment fact.

Staging keeps one row per provider interaction. The fact collapses
interactions into one row per payment, with its final state, start time,
booking company and a flag for a failed payment on the same reservation in
the 24 hours before it started.

The prior-failure lookback is the one place where a naive plan joins a
reservation's payments with each other. Here it is a range-framed window
over ``(reservation_id, day bucket)``: each start marker counts the failure
markers in ``[start - 24h, start)``. Failure markers are copied into the
bucket of their own day and the next, so a bucket holds at most two days of
one reservation, and a reservation with very many payments is spread over
many tasks instead of one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.time import MICROS_PER_DAY, epoch_micros, minutes_between
from itinera.operators.core import first_per_key
from itinera.schemas import FACT_COLUMNS, STAGED_COLUMNS

LOOKBACK = timedelta(hours=24)


def money(c):
    """A double amount as decimal(38,9) rounded to 9 places; NaN and NULL give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c.try_cast("decimal(38,9)"))


def stage_payment_rows(raw: DataFrame) -> DataFrame:
    """Raw interactions in staged form, one row per input row."""
    return raw.select(
        F.col("id").alias("payment_event_id"),
        F.nullif(F.col("payment_id"), F.lit("")).alias("payment_id"),
        "reservation_id", "action", "status",
        money("amount_usd").alias("amount_usd"),
        "payment_method", "payment_policy", "created_at", "updated_at",
    )


# Columns that break ties between versions of one interaction written at the same
# instant: the most complete version wins, then the smallest values.
VERSION_TIEBREAK = ("status", "action", "payment_id", "reservation_id", "amount_usd", "payment_method",
                    "payment_policy", "created_at")


def version_order() -> list:
    """Latest ``updated_at`` first (NULL lowest); ties broken by value so the choice never depends on input order."""
    return [F.col("updated_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in VERSION_TIEBREAK]]


def latest_per_interaction(staged: DataFrame) -> DataFrame:
    """One row per ``payment_event_id``: the one written last."""
    return first_per_key(staged, ["payment_event_id"], version_order())


def stage_payments(raw: DataFrame) -> DataFrame:
    """The staged interaction table built from the whole raw feed."""
    return latest_per_interaction(stage_payment_rows(raw)).select(*STAGED_COLUMNS)


def resolve_payment_key(staged: DataFrame) -> DataFrame:
    """``payment_key`` is the provider's payment id, else ``unassigned_`` plus the interaction id."""
    key = F.coalesce(F.col("payment_id"), F.concat(F.lit("unassigned_"), F.col("payment_event_id")))
    return staged.withColumn("payment_key", key).withColumn("is_unresolved", F.col("payment_id").isNull())


def final_status(keyed: DataFrame) -> DataFrame:
    """Each payment's last interaction: latest ``updated_at`` (NULL lowest), ties to the greater row id."""
    return first_per_key(keyed, ["payment_key"], [F.col("updated_at").desc_nulls_last(),
                                                  F.col("payment_event_id").desc()])


def payment_start(keyed: DataFrame) -> DataFrame:
    """Earliest ``created_at`` of each payment, as ``initiated_at``."""
    return keyed.groupBy("payment_key").agg(F.min("created_at").alias("initiated_at"))


def collapse_payments(keyed: DataFrame) -> DataFrame:
    """One row per payment: its final interaction, plus the earliest start of any of its interactions.

    The final row and the start share one window partition on ``payment_key``,
    so the collapse takes a single shuffle and no join.
    """
    ordered = Window.partitionBy("payment_key").orderBy(F.col("updated_at").desc_nulls_last(),
                                                        F.col("payment_event_id").desc())
    whole = Window.partitionBy("payment_key")
    last = (keyed.withColumn("_rank", F.row_number().over(ordered))
            .withColumn("initiated_at", F.min("created_at").over(whole))
            .where(F.col("_rank") == 1))
    return last.select(
        "payment_key", "reservation_id",
        F.col("status").alias("final_status"), F.col("action").alias("final_action"),
        "amount_usd", "payment_method", "payment_policy", "initiated_at",
        F.col("updated_at").alias("resolved_at"), "is_unresolved")


def reservation_company(history: DataFrame) -> DataFrame:
    """One company per reservation from its history rows (the smallest, for repeatable results)."""
    return history.groupBy("reservation_id").agg(F.min("company_id").alias("company_id"))


def enrich_company(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the booking company; reservations without history get NULL.

    The history is reduced to one row per reservation before the join, so the
    join cannot fan out; AQE picks broadcast or sort-merge and splits skew.
    """
    return payments.join(reservation_company(history), "reservation_id", "left")


def flag_prior_failure(payments: DataFrame, lookback: timedelta = LOOKBACK,
                       flag: str = "had_failed_attempt_prior_24h") -> DataFrame:
    """TRUE when another payment on the same reservation failed in ``[initiated_at - lookback, initiated_at)``.

    ``payments`` holds one row per payment with ``reservation_id``,
    ``final_status``, ``initiated_at`` and ``resolved_at``. The flag is never NULL.

    Every payment row is exploded once into its markers (one start marker,
    plus two failure markers for a failure), so the input is computed a
    single time and crosses one shuffle on ``(reservation_id, bucket)``.
    """
    payments = payments.drop(flag)
    cols = payments.columns
    span = int(lookback.total_seconds() * 1_000_000)
    bucket_size = max(span, MICROS_PER_DAY)
    start_t = epoch_micros("initiated_at")
    fail_t = epoch_micros("resolved_at")
    is_fail = ((F.col("final_status") == "failed") & F.col("reservation_id").isNotNull()
               & F.col("resolved_at").isNotNull())
    # A failed payment resolved before it started lies in its own lookback; it must not count for itself.
    own = F.coalesce(is_fail & (fail_t >= start_t - span) & (fail_t < start_t), F.lit(False)).cast("int")

    def marker(kind: int, t, bucket):
        return F.struct(F.lit(kind).alias("fail"), t.alias("t"), bucket.alias("bucket"))

    fail_bucket = F.floor(fail_t / bucket_size)
    markers = F.array(
        marker(0, start_t, F.floor(start_t / bucket_size)),
        F.when(is_fail, marker(1, fail_t, fail_bucket)),
        F.when(is_fail, marker(1, fail_t, fail_bucket + 1)))
    exploded = (payments.withColumn("_own", own)
                .select(*cols, "_own", F.explode(F.filter(markers, lambda m: m.isNotNull())).alias("_m")))
    w = Window.partitionBy("reservation_id", "_m.bucket").orderBy("_m.t").rangeBetween(-span, -1)
    counted = exploded.withColumn("_n", F.sum("_m.fail").over(w)).where(F.col("_m.fail") == 0)
    hit = (F.col("reservation_id").isNotNull() & F.col("initiated_at").isNotNull()
           & (F.coalesce(F.col("_n"), F.lit(0)) - F.col("_own") > 0))
    return counted.withColumn(flag, F.coalesce(hit, F.lit(False))).select(*cols, flag)


def build_payment_fact(staged: DataFrame, history: DataFrame) -> DataFrame:
    """The payment fact: one row per ``payment_key``.

    The company is joined last: its join deals rows by reservation, and the
    flag's window would keep that, with all of a busy reservation in one task.
    """
    payments = flag_prior_failure(collapse_payments(resolve_payment_key(staged)))
    return enrich_company(payments, history).select(*FACT_COLUMNS)


def failed_payment_recovery(fact: DataFrame, window: timedelta = LOOKBACK) -> DataFrame:
    """For each failed payment, the first successful payment on its reservation within ``window`` after it.

    Same bucketed window shape as the prior-failure flag, from one pass over
    the fact: a failure is a marker in the bucket of its day; a success is
    copied into the bucket of its day and the one before; each failure takes
    the minimum ``(initiated_at, payment_key)`` in ``(failed_at, failed_at + window]``.
    """
    span = int(window.total_seconds() * 1_000_000)
    bucket_size = max(span, MICROS_PER_DAY)
    fail_t = epoch_micros("resolved_at")
    ok_t = epoch_micros("initiated_at")
    is_fail = F.col("final_status") == "failed"
    is_ok = ((F.col("final_status") == "succeeded") & F.col("reservation_id").isNotNull()
             & F.col("initiated_at").isNotNull())
    ok_bucket = F.floor(ok_t / bucket_size)

    def marker(kind: int, t, bucket):
        return F.struct(F.lit(kind).alias("fail"), t.alias("t"), bucket.alias("bucket"))

    markers = F.array(F.when(is_fail, marker(1, fail_t, F.floor(fail_t / bucket_size))),
                      F.when(is_ok, marker(0, ok_t, ok_bucket)), F.when(is_ok, marker(0, ok_t, ok_bucket - 1)))
    rows = fact.where(is_fail | is_ok).select(
        "payment_key", "reservation_id", "initiated_at", F.col("resolved_at").alias("failed_at"),
        F.explode(F.filter(markers, lambda m: m.isNotNull())).alias("_m")).withColumn("_bucket", F.col("_m.bucket"))
    # The fact may come dealt by reservation alone, which would keep a busy reservation in one task.
    rows = rows.repartition("reservation_id", "_bucket")
    ok = F.when(F.col("_m.fail") == 0, F.struct(F.col("initiated_at").alias("at"), F.col("payment_key").alias("key")))
    w = Window.partitionBy("reservation_id", "_bucket").orderBy("_m.t").rangeBetween(1, span)
    found = rows.withColumn("_first", F.min(ok).over(w)).where(F.col("_m.fail") == 1)
    usable = F.col("reservation_id").isNotNull() & F.col("failed_at").isNotNull()
    first = F.when(usable, F.col("_first"))
    return found.select(
        "payment_key", "reservation_id", "failed_at",
        first["key"].alias("recovery_payment_key"),
        first.isNotNull().alias("recovered"),
        minutes_between(F.col("failed_at"), first["at"]).alias("minutes_to_recovery"))


def payment_attempt_chains(fact: DataFrame) -> DataFrame:
    """Per reservation with a failed payment: failures before the first success and the time to recover.

    Attempts are ordered by ``initiated_at``, then ``payment_key``. Built from
    per-reservation aggregations (combined map-side) and one join of their
    one-row results, so a reservation with very many attempts is never
    gathered in one task.
    """
    base = fact.where(F.col("reservation_id").isNotNull() & F.col("initiated_at").isNotNull())
    position = F.struct("initiated_at", "payment_key")
    per_res = base.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("final_status") == "failed").alias("failed_attempts"),
        F.min(F.when(F.col("final_status") == "failed", F.col("initiated_at"))).alias("first_failure_at"),
        F.min(F.when(F.col("final_status") == "succeeded", position)).alias("_first_ok"))
    with_failures = per_res.where(F.col("failed_attempts") > 0)
    before = (base.where(F.col("final_status") == "failed").select("reservation_id", position.alias("_pos"))
              .join(with_failures.select("reservation_id", "_first_ok"), "reservation_id")
              .where(F.col("_first_ok").isNull() | (F.col("_pos") < F.col("_first_ok")))
              .groupBy("reservation_id").agg(F.count(F.lit(1)).alias("failures_before_first_success")))
    chains = with_failures.join(before, "reservation_id", "left")
    first_ok = F.col("_first_ok.initiated_at")
    recovered = first_ok > F.col("first_failure_at")
    return chains.select(
        "reservation_id", "attempts", "failed_attempts",
        F.coalesce("failures_before_first_success", F.lit(0)).cast("bigint").alias("failures_before_first_success"),
        "first_failure_at", first_ok.alias("first_success_at"),
        F.when(recovered, (epoch_micros(first_ok) - epoch_micros("first_failure_at")) / F.lit(3_600_000_000.0))
        .alias("hours_to_recover"))


def reservation_payment_summary(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Per reservation: payment attempts, outcomes, revenue and current snapshot status."""
    per_res = fact.where(F.col("reservation_id").isNotNull()).groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("final_status") == "succeeded").alias("succeeded_payments"),
        F.count_if(F.col("final_status") == "failed").alias("failed_payments"),
        F.sum(F.when(F.col("final_status") == "succeeded", F.col("amount_usd"))).alias("revenue"),
        F.min("initiated_at").alias("first_payment_at"),
        F.count_if(F.col("had_failed_attempt_prior_24h")).alias("flagged_payments"))
    current = (history.where(F.col("is_current")).groupBy("reservation_id")
               .agg(F.min("new_status").alias("current_status")))
    return per_res.join(current, "reservation_id", "left")
