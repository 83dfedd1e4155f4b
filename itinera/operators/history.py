"""Reservation history from nightly snapshots (SCD Type 2) and questions over it.

Snapshots only show each reservation's status at the end of a night, so
same-day changes are invisible and missed nights make changes look adjacent;
``snapshot_gaps`` exposes the latter. Every operator partitions by
``reservation_id`` only, and the change detection and the interval ends share
one window specification, so the history costs one shuffle and one sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.time import iso_week_start
from itinera.operators.core import first_per_key, rate
from itinera.operators.payments import money

# Night order within a reservation; repeated nights are ordered by their values
# so that the result does not depend on input order.
def _night_order() -> list:
    return [F.col("snapshot_date").asc(), F.col("status").asc_nulls_first(), F.col("company_id").asc_nulls_first(),
            F.col("traveler_id").asc_nulls_first(), F.col("amount_usd").asc_nulls_first()]

TERMINAL_STATUSES = ("completed", "cancelled")


def snapshot_transitions(snapshots: DataFrame) -> DataFrame:
    """Nights whose status differs from the previous available night; first sight kept unless NULL."""
    w = Window.partitionBy("reservation_id").orderBy(*_night_order())
    prev = F.lag("status").over(w)
    return (snapshots.withColumn("previous_status", prev)
            .where(~F.col("status").eqNullSafe(F.col("previous_status"))))


def scd2_intervals(transitions: DataFrame) -> DataFrame:
    """Status intervals ``[valid_from, valid_to)``; the open interval is current."""
    w = Window.partitionBy("reservation_id").orderBy(*_night_order())
    return transitions.select(
        "reservation_id", "previous_status", F.col("status").alias("new_status"),
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(w).alias("valid_to"),
        F.lead("snapshot_date").over(w).isNull().alias("is_current"),
        "company_id", "traveler_id", money("amount_usd").alias("amount_usd"))


def reservation_history(snapshots: DataFrame) -> DataFrame:
    """The SCD-2 history of reservation status built from all snapshots."""
    return scd2_intervals(snapshot_transitions(snapshots))


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Pairs of consecutive observed nights more than one day apart, per reservation.

    Repeated rows of one night lag onto the same date and give a difference of
    zero, so no separate ``distinct`` (and no extra shuffle) is needed.
    """
    w = Window.partitionBy("reservation_id").orderBy("snapshot_date")
    prev = F.lag("snapshot_date").over(w)
    pairs = snapshots.select("reservation_id", prev.alias("gap_after"), F.col("snapshot_date").alias("gap_before"))
    days = F.datediff("gap_before", "gap_after")
    return pairs.where(days > 1).select("reservation_id", "gap_after", "gap_before",
                                        (days - 1).cast("int").alias("missing_nights"))


def disappearances(snapshots: DataFrame) -> DataFrame:
    """Reservations absent from the latest snapshot, with their last night and status there.

    The latest night is a scalar subquery, evaluated once and shipped to tasks as a literal.
    """
    latest = snapshots.agg(F.max("snapshot_date")).scalar()
    last = snapshots.groupBy("reservation_id").agg(
        F.max("snapshot_date").alias("last_seen"),
        F.max_by("status", F.struct("snapshot_date", F.col("status").isNotNull(), "status")).alias("last_status"))
    gone = last.where(F.col("last_seen") < latest)
    return gone.select("reservation_id", "last_seen",
                       F.datediff(latest, F.col("last_seen")).cast("int").alias("nights_absent"),
                       "last_status",
                       F.coalesce(F.col("last_status").isin(*TERMINAL_STATUSES), F.lit(False))
                       .alias("ended_in_terminal"))


def time_in_status_history(history: DataFrame) -> DataFrame:
    """Observed days per status over closed intervals."""
    length = F.datediff("valid_to", "valid_from")
    return history.groupBy("new_status").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count(length).alias("closed_intervals"),
        F.avg(length).alias("avg_observed_days"),
        F.max(length).cast("int").alias("max_observed_days"))


def status_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Each reservation's interval covering ``as_of``."""
    day = F.lit(as_of)
    covering = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    one = first_per_key(covering, ["reservation_id"], [F.col("valid_from").desc(), F.col("new_status").asc()])
    return one.select("reservation_id", F.col("new_status").alias("status"), "valid_from", "company_id",
                      "amount_usd")


def cancellation_rate_weekly(history: DataFrame) -> DataFrame:
    """Share of reservations, by ISO week first seen, that ever reach ``cancelled``."""
    per_res = history.groupBy("reservation_id").agg(
        F.min("valid_from").alias("first_seen"),
        F.max(F.coalesce(F.col("new_status") == "cancelled", F.lit(False))).alias("cancelled"))
    weekly = per_res.groupBy(iso_week_start("first_seen").alias("week")).agg(
        F.count(F.lit(1)).alias("reservations"),
        F.count_if("cancelled").alias("cancelled_reservations"))
    return weekly.withColumn("cancellation_rate", rate(F.col("cancelled_reservations"), F.col("reservations")))
