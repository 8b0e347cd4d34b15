"""Apply corrections of delivered trips to the stored warehouse, and show what they change.

Trips under review are delivered again and again. The newest record of a trip
stands for it, in place of all rows that the trips export has under its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import epoch_seconds, parse_date, parse_local_timestamp
from ridemart.plans import model, reports
from ridemart.plans.model import Star
from ridemart.plans.pipeline import start_month
from ridemart.sources.exports import EXPORT_COLUMNS
from ridemart.sources.warehouse import Warehouse


def newest_records(deliveries: DataFrame) -> DataFrame:
    """One raw trip for each delivered trip_id: the record delivered last, on one date the one with the greatest id."""
    details = [c for c in EXPORT_COLUMNS["trips"] if c != "trip_id"]
    newest = F.max_by(F.struct(*details), F.struct("delivered_on", "record_id"))
    return deliveries.groupBy("trip_id").agg(newest.alias("r")).select("trip_id", "r.*")


def corrected_trips(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The raw trips with delivered ones replaced by their newest record; delivered trips that are missing are added."""
    newest = newest_records(deliveries)
    kept = trips.join(newest.select("trip_id"), "trip_id", "left_anti")
    return kept.select(*EXPORT_COLUMNS["trips"]).unionByName(newest)


def trip_reports(star: Star, fact_trips: DataFrame) -> dict[str, DataFrame]:
    """The reports that read the trips fact, by the name of their stored table."""
    riders, calendar, days = star.dim_riders(), star.dim_date(), star.calendar_days
    return {
        "gold_trips_time_per_age": reports.ride_time_by_age(fact_trips, sort=False),
        "gold_trips_time_per_membertype": reports.ride_time_by_membership(fact_trips, riders),
        "gold_trips_time_per_stations": reports.ride_time_by_station_pair(fact_trips),
        "gold_trips_per_date": reports.ride_time_by_weekday_slot(fact_trips, calendar, sort=False, days=days),
        "gold_payments_per_rides_minutes": reports.spend_vs_ride_time(star.fact_payments(), fact_trips, calendar, days=days),
    }


def months_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips and seconds ridden per month of the start in two versions of the trips fact."""
    sides = {"before": before, "after": after}
    rows = None
    for side, fact in sides.items():
        own = fact.select(
            F.year("start_at_date").alias("year"),
            F.month("start_at_date").alias("month"),
            *(F.lit(int(s == side)).cast("long").alias(f"trips_{s}") for s in sides),
            *((F.col("time_spent") if s == side else F.lit(None).cast("long")).alias(f"seconds_{s}") for s in sides),
        )
        rows = own if rows is None else rows.unionByName(own)
    totals = [f"{what}_{s}" for what in ("trips", "seconds") for s in sides]
    return rows.groupBy("year", "month").agg(*(F.sum(c).alias(c) for c in totals))


def restate_trips(warehouse: Warehouse, star: Star) -> DataFrame:
    """Store the corrected trips fact and its reports; returns each month's figures before and after.

    Whatever the warehouse holds, `fact_trips` then has the corrected trips, and the
    reports on it agree. Only months and reports whose rows differ from those stored
    are written, so that applying the same deliveries again writes nothing.
    """
    trips, deliveries = star.exports.trips(), star.exports.read("trip_deliveries")
    corrected = model.fact_trips(corrected_trips(trips, deliveries), star.dim_riders())
    warehouse.replace_changed(corrected, "fact_trips", start_month())
    stored = warehouse.table("fact_trips")
    for name, report in trip_reports(star, stored).items():
        warehouse.replace_changed(report, name)
    return months_before_and_after(star.fact_trips(), stored)


def ride_figures_as_known(deliveries: DataFrame) -> DataFrame:
    """Trips and seconds ridden per month of the start, as the records delivered by each month's end had them.

    A trip counts with its newest record at that time, whoever rode. Each record adds to
    its month from the end of the month of its delivery on, and is taken out again when
    a newer one comes, so that every record is counted twice at most, however
    many month ends there are. Returns as_of, year, month, trips and seconds.
    """
    day = parse_date("delivered_on")
    start, end = (epoch_seconds(parse_local_timestamp(c)) for c in ("start_at", "ended_at"))
    began = F.to_date(parse_local_timestamp("start_at"))
    record = F.struct(F.year(began).alias("year"), F.month(began).alias("month"), (end - start).alias("seconds"))
    dated = deliveries.withColumn("as_of", F.last_day(day)).filter("as_of IS NOT NULL")
    newest = dated.groupBy("trip_id", "as_of").agg(F.max_by(record, F.struct(day, "record_id")).alias("r"))
    replaced = F.lead("as_of").over(Window.partitionBy("trip_id").orderBy("as_of"))
    changes = newest.withColumn("replaced", replaced).select(
        "r.*", F.inline(F.array(*(F.struct(F.col(c).alias("as_of"), F.lit(n).alias("sign")) for c, n in (("as_of", 1), ("replaced", -1)))))
    )
    measured = F.when(F.col("seconds").isNotNull(), F.col("sign"))
    summed = changes.filter("as_of IS NOT NULL AND year IS NOT NULL").groupBy("year", "month", "as_of").agg(
        F.sum("sign").alias("trips"),
        F.coalesce(F.sum(measured), F.lit(0)).alias("measured"),
        F.coalesce(F.sum(F.col("seconds") * F.col("sign")), F.lit(0)).alias("seconds"),
    )
    # Month ends without a change of a month's figures get a row too.
    last = dated.agg(F.max("as_of")).first()[0]
    ends = F.transform(F.expr("sequence(trunc(first, 'MM'), trunc(last, 'MM'), interval 1 month)"), F.last_day)
    months = summed.groupBy("year", "month").agg(F.min("as_of").alias("first")).withColumn("last", F.lit(last).cast("date"))
    every = months.select("year", "month", F.explode(ends).alias("as_of")).join(summed, ["year", "month", "as_of"], "left")
    so_far = Window.partitionBy("year", "month").orderBy("as_of")
    known = every.select("as_of", "year", "month", *(F.sum(c).over(so_far).alias(c) for c in ("trips", "measured", "seconds")))
    return known.filter("trips > 0").select("as_of", "year", "month", "trips", F.when(F.col("measured") > 0, F.col("seconds")).alias("seconds"))
