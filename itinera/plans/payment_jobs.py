"""Questions answered from the payment feed, the reservation snapshots and the payment fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.operators import metrics as mt
from itinera.operators import payments as pm
from itinera.operators import quality as dq
from itinera.operators.history import reservation_history
from itinera.session import use_utc
from itinera.sources.tables import read_table


def load_raw_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "raw_payments")


def staged_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged interaction table as a lazy plan over the raw feed."""
    return pm.stage_payments(load_raw_payments(spark, tables_dir))


def reservation_history_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return reservation_history(read_table(spark, tables_dir, "raw_reservations"))


def payment_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment fact as a lazy plan over the raw feeds."""
    return pm.build_payment_fact(staged_payments(spark, tables_dir), reservation_history_of(spark, tables_dir))


def stage_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw interactions projected into staged form, one row per input row."""
    return pm.stage_payment_rows(load_raw_payments(spark, tables_dir))


def payment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged interaction with its payment key."""
    keyed = pm.resolve_payment_key(pm.stage_payment_rows(load_raw_payments(spark, tables_dir)))
    return keyed.select("payment_event_id", "payment_id", "reservation_id", "status", "updated_at", "payment_key",
                        "is_unresolved")


def payment_metric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five governed payment metrics over all payments."""
    return mt.query_metrics(payment_fact(spark, tables_dir))


def metrics_by_policy_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Governed metrics by payment policy and month of payment start."""
    return mt.query_metrics(payment_fact(spark, tables_dir), by=["payment_policy"], grain="month")


def metrics_by_method_status_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Governed metrics by payment method, final status and ISO week of payment start."""
    return mt.query_metrics(payment_fact(spark, tables_dir), by=["payment_method", "final_status"], grain="week")


def query_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample metric request: revenue, volume and ratios of pay-now payments by company and week."""
    return mt.query_metrics(payment_fact(spark, tables_dir),
                            ["total_revenue", "payment_count", "avg_payment_value", "failed_payment_rate"],
                            by=["company_id"], grain="week", where=F.col("payment_policy") == "pay_now")


def daily_company_payment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payment metrics per company, with payments that followed a recent failure."""
    return mt.daily_company_payment_metrics(payment_fact(spark, tables_dir))


def refund_rate_by_company_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund share and refunded amount of settled payments per company and month."""
    return mt.refund_rate_by_company_month(payment_fact(spark, tables_dir))


def top_companies_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue companies of each month."""
    return mt.top_companies_by_revenue(payment_fact(spark, tables_dir))


def failed_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each failed payment was followed by a success on its reservation within 24 hours."""
    return pm.failed_payment_recovery(payment_fact(spark, tables_dir))


def reservation_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, outcomes, revenue and current status per reservation."""
    history = reservation_history_of(spark, tables_dir)
    return pm.reservation_payment_summary(pm.build_payment_fact(staged_payments(spark, tables_dir), history), history)


def payment_attempt_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts before the first success, and hours to recover, per reservation with a failure."""
    return pm.payment_attempt_chains(payment_fact(spark, tables_dir))


def check_unique_payment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw interaction ids found on more than one row."""
    return dq.check_unique(load_raw_payments(spark, tables_dir), "id")


def check_staged_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows missing their row key or reservation, one row per missing column (one pass)."""
    staged = staged_payments(spark, tables_dir)
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("payment_event_id", "reservation_id")]),
                       lambda c: c.isNotNull())
    return staged.select(F.explode(missing).alias("checked_column"), "payment_event_id", "created_at")


def check_payment_id_assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-initiation interactions still lacking a provider payment id (a warning)."""
    return dq.payment_id_unassigned(staged_payments(spark, tables_dir)).select(
        "payment_event_id", "action", "status", "created_at")


def check_staged_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged status and action values outside their accepted sets, counted in one aggregation."""
    staged = staged_payments(spark, tables_dir)
    bad = F.filter(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)),
               F.struct(F.lit(c).alias("checked_column"), F.col(c).alias("bad_value")))
        for c, values in (("status", dq.PAYMENT_STATUSES), ("action", dq.PAYMENT_ACTIONS))]), lambda x: x.isNotNull())
    return (staged.select(F.explode(bad).alias("_bad")).groupBy("_bad.checked_column", "_bad.bad_value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def check_negative_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged amounts below zero."""
    return dq.check_range(staged_payments(spark, tables_dir), "amount_usd", lo=0).select(
        "payment_event_id", "amount_usd")


def check_payment_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payments whose reservation never appears in the history (a warning)."""
    return dq.check_relationship(staged_payments(spark, tables_dir), "reservation_id",
                                 reservation_history_of(spark, tables_dir), "reservation_id").select(
        "payment_event_id", "reservation_id")


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the event log and the payment feed at 2026-05-31 00:00 UTC."""
    use_utc(spark)
    as_of = dt.datetime(2026, 5, 31, tzinfo=dt.timezone.utc)
    feeds = {"bi_events": (read_table(spark, tables_dir, "bi_events"), "loaded_at"),
             "raw_payments": (read_table(spark, tables_dir, "raw_payments"), "updated_at")}
    return dq.check_freshness(feeds, as_of, dt.timedelta(hours=12), dt.timedelta(hours=24))
