"""What each report includes and leaves out of the raw trips and payments.

Reports differ in their totals because they drop different rows. Each source is
reduced once to its rows per rider and month; whether a report includes such a
group follows from the rider and the month alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.plans.model import Star

#: Reports on each source, and which of them need a date inside the calendar.
REPORTS = {
    "trips": (
        "ride_time_by_age",
        "ride_time_by_membership",
        "ride_time_by_station_pair",
        "ride_time_by_weekday_slot",
        "spend_vs_ride_time",
    ),
    "payments": ("spend_by_month", "spend_by_signup_age", "spend_by_rider_month", "spend_vs_ride_time"),
}
DATED = {"ride_time_by_weekday_slot", "spend_by_month", "spend_by_rider_month", "spend_vs_ride_time"}
#: The report that needs both a ride and a payment in the rider's month.
TWO_SIDED = "spend_vs_ride_time"
GROUP = ("rider_id", "year", "month")


def _months(star: Star, rows: DataFrame, date: str, total: str) -> DataFrame:
    """Rows and their total per rider and calendar month; dates outside the calendar have a null month."""
    dated = F.when(star.in_calendar(F.col(date)), F.col(date))
    return rows.groupBy("rider_id", F.year(dated).alias("year"), F.month(dated).alias("month")).agg(
        F.count("*").alias("rows"), F.sum(total).alias("total")
    )


def _outcome(report: str) -> Column:
    """The first reason for which the report drops a group's rows, or 'included'."""
    outcome = F.when(~F.col("known"), "no_rider")
    if report in DATED:
        outcome = outcome.when(F.col("month").isNull(), "outside_calendar")
    if report == TWO_SIDED:
        outcome = outcome.when(~F.col("both"), "one_sided_month")
    return F.struct(F.lit(report).alias("report"), outcome.otherwise("included").alias("outcome"))


def report_coverage(star: Star) -> DataFrame:
    """Source rows, seconds ridden and money by report, source and outcome.

    Outcomes are no_rider (the rider is missing or unknown), outside_calendar,
    one_sided_month (no payment beside the rides of a rider's month, or the reverse)
    and included. For each report and source the rows add up to the source table.
    """
    months = {
        "trips": _months(star, star.typed_trips(), "start_at_date", "time_spent"),
        "payments": _months(star, star.typed_payments(), "date", "amount"),
    }
    riders = star.dim_riders().select("rider_id", F.lit(True).alias("known"))
    types = {source: rows.schema["total"].dataType for source, rows in months.items()}
    out = None
    for source, other in (("trips", "payments"), ("payments", "trips")):
        beside = months[other].filter("month IS NOT NULL").select(*GROUP, F.lit(True).alias("both"))
        judged = months[source].join(riders, "rider_id", "left").join(beside, list(GROUP), "left")
        each = F.inline(F.array(*map(_outcome, REPORTS[source])))
        totals = judged.fillna(False, ["known", "both"]).select("rows", "total", each)
        own = totals.groupBy("report", F.lit(source).alias("source"), "outcome").agg(
            F.sum("rows").alias("rows"),
            *(
                (F.sum("total") if s == source else F.lit(None)).cast(types[s]).alias(name)
                for s, name in (("trips", "total_seconds"), ("payments", "total_amount"))
            ),
        )
        out = own if out is None else out.unionByName(own)
    return out
