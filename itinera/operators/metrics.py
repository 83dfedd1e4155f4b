"""Governed payment metrics over the payment fact, and a small metric request API.

Measures are aggregations; ratio metrics are computed after aggregation from
the group's own sums and counts, never averaged from finer groups. A request
is answered with one ``groupBy().agg()`` (one scan, one shuffle with map-side
combine), then a projection of the ratios.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.time import iso_week_start, month_start, utc_date
from itinera.operators.core import rate

def succeeded() -> Column:
    return F.col("final_status") == "succeeded"


def failed() -> Column:
    return F.col("final_status") == "failed"


@dataclass(frozen=True)
class Measure:
    """An aggregation over fact rows."""

    name: str
    build: Callable[[], Column]


@dataclass(frozen=True)
class Metric:
    """A named metric: either a measure or a ratio of two measures."""

    name: str
    description: str
    measure: str | None = None
    numerator: str | None = None
    denominator: str | None = None

    @property
    def measures(self) -> tuple[str, ...]:
        return (self.measure,) if self.measure else (self.numerator, self.denominator)


MEASURES = {
    "total_revenue": Measure("total_revenue", lambda: F.sum(F.when(succeeded(), F.col("amount_usd")))),
    "payment_count": Measure("payment_count", lambda: F.count("payment_key")),
    "failed_payment_count": Measure("failed_payment_count", lambda: F.count_if(failed())),
}

METRICS = {
    m.name: m
    for m in (
        Metric("total_revenue", "Sum of amounts of payments whose final status is succeeded",
               measure="total_revenue"),
        Metric("payment_count", "All payments, whatever their status", measure="payment_count"),
        Metric("failed_payment_count", "Payments whose final status is failed", measure="failed_payment_count"),
        Metric("avg_payment_value", "Revenue per attempt: total_revenue / payment_count",
               numerator="total_revenue", denominator="payment_count"),
        Metric("failed_payment_rate", "failed_payment_count / payment_count",
               numerator="failed_payment_count", denominator="payment_count"),
    )
}

# Dimensions a request may slice by.
DIMENSIONS = ("company_id", "payment_policy", "payment_method", "final_status", "reservation_id")

GRAINS: dict[str, Callable[[Column], Column]] = {
    "day": utc_date,
    "week": iso_week_start,
    "month": month_start,
}

ALL_METRICS = ("total_revenue", "payment_count", "failed_payment_count", "avg_payment_value",
               "failed_payment_rate")


def query_metrics(fact: DataFrame, metrics: Sequence[str] = ALL_METRICS, by: Sequence[str] = (),
                  grain: str | None = None, where: Column | None = None,
                  time_column: str = "initiated_at") -> DataFrame:
    """Chosen metrics sliced by ``by`` dimensions and an optional time grain of ``initiated_at``.

    The time column is named after the grain (``day``, ``week`` or ``month``)
    and comes right after the dimensions.
    """
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}")
    bad_dims = [d for d in by if d not in DIMENSIONS]
    if bad_dims:
        raise ValueError(f"unknown dimensions: {bad_dims}")
    if grain is not None and grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAINS)}")
    rows = fact if where is None else fact.where(where)
    keys = [F.col(d) for d in by]
    if grain is not None:
        keys.append(GRAINS[grain](F.col(time_column)).alias(grain))
    needed = []
    for m in metrics:
        for name in METRICS[m].measures:
            if name not in needed:
                needed.append(name)
    agg = rows.groupBy(*keys).agg(*[MEASURES[n].build().alias(n) for n in needed])
    out = []
    for m in metrics:
        spec = METRICS[m]
        if spec.measure:
            out.append(F.col(spec.measure).alias(m))
        else:
            out.append(rate(F.col(spec.numerator), F.col(spec.denominator)).alias(m))
    key_names = list(by) + ([grain] if grain else [])
    return agg.select(*key_names, *out)


def daily_company_payment_metrics(fact: DataFrame) -> DataFrame:
    """Per company and day: counts, revenue, ratios and payments flagged after a recent failure."""
    agg = fact.groupBy("company_id", utc_date("initiated_at").alias("day")).agg(
        MEASURES["payment_count"].build().alias("payment_count"),
        MEASURES["failed_payment_count"].build().alias("failed_payment_count"),
        MEASURES["total_revenue"].build().alias("total_revenue"),
        F.count_if(F.col("had_failed_attempt_prior_24h")).alias("flagged_payment_count"))
    return agg.select("company_id", "day", "payment_count", "failed_payment_count", "total_revenue",
                      rate(F.col("total_revenue"), F.col("payment_count")).alias("avg_payment_value"),
                      rate(F.col("failed_payment_count"), F.col("payment_count")).alias("failed_payment_rate"),
                      "flagged_payment_count")


def refund_rate_by_company_month(fact: DataFrame) -> DataFrame:
    """Share of settled payments later refunded, and the refunded amount, per company and month."""
    refunded = F.col("final_status") == "refunded"
    settled = fact.where(succeeded() | refunded)
    agg = settled.groupBy("company_id", month_start("initiated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("settled_payments"),
        F.count_if(refunded).alias("refunded_payments"),
        F.sum(F.when(refunded, F.col("amount_usd"))).alias("refunded_amount"))
    return agg.select("company_id", "month", "settled_payments", "refunded_payments",
                      rate(F.col("refunded_payments"), F.col("settled_payments")).alias("refund_rate"),
                      "refunded_amount")


def top_companies_by_revenue(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` companies by revenue in each month.

    ``row_number() <= top`` lets Catalyst keep only the best ``top`` rows per
    month in each task before the shuffle (``WindowGroupLimit``).
    """
    per = query_metrics(fact.where(F.col("company_id").isNotNull()), ["total_revenue", "payment_count"],
                        by=["company_id"], grain="month")
    ranked = per.where(F.col("total_revenue").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("total_revenue").desc(), F.col("company_id").asc())
    return (ranked.withColumn("revenue_rank", F.row_number().over(w).cast("int"))
            .where(F.col("revenue_rank") <= top)
            .select("month", "revenue_rank", "company_id", "total_revenue", "payment_count"))
