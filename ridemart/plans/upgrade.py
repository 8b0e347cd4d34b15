"""Bring a stored warehouse to money with cents and the membership flag on trips."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.plans import model, reports
from ridemart.plans.pipeline import AMOUNTS, riders_to_join
from ridemart.sources.warehouse import Warehouse

FACTS = ("fact_trips", "fact_payments")
REPORTS = (
    "gold_payments_per_date",
    "gold_payments_per_age",
    "gold_payments_per_rides",
    "gold_payments_per_rides_minutes",
)
UPGRADED = FACTS + REPORTS


def _upgraded(warehouse: Warehouse, name: str, amount_type: str) -> DataFrame:
    """The new rows of a table, from the stored tables that it is built on."""
    t = warehouse.table
    if name == "fact_trips":
        flags = riders_to_join(t("dim_riders")).select("rider_id", "is_member")
        return t(name).select(*model.FACT_TRIPS_COLUMNS).join(flags, "rider_id").select(*model.FACT_TRIPS_COLUMNS, "is_member")
    if name == "fact_payments":
        return model.fact_payments(t("bronze_payments"), riders_to_join(t("dim_riders")), amount_type)
    payments, calendar = t("fact_payments"), t("dim_date")
    if name == "gold_payments_per_date":
        return reports.spend_by_month(payments, calendar, sort=False)
    if name == "gold_payments_per_age":
        return reports.spend_by_signup_age(payments, sort=False)
    if name == "gold_payments_per_rides":
        return reports.spend_by_rider_month(payments, calendar, sort=False)
    return reports.spend_vs_ride_time(payments, t("fact_trips"), calendar)


def _upgrade_table(warehouse: Warehouse, name: str, amount_type: str) -> tuple:
    """Replace one table by its upgraded rows; returns its row of the result."""
    old = warehouse.table(name)
    amount = next((c for c in AMOUNTS if c in old.columns), None)
    total = (F.sum(amount) if amount else F.lit(None)).cast("decimal(38,2)")
    before = old.agg(total).first()[0] if amount else None
    warehouse.replace_changed(_upgraded(warehouse, name, amount_type), name)
    members = F.lit(None) if amount else F.count_if("is_member")
    rows, after, member_trips = warehouse.table(name).agg(F.count("*"), total, members).first()
    return name, rows, before, after, member_trips


def upgrade_warehouse(warehouse: Warehouse, amount_type: str = "decimal(14,2)") -> DataFrame:
    """Store the upgraded facts and payment reports under their old names, facts first.

    Amounts are parsed again from the landed text, as the stored ones have lost their
    cents. Each table is replaced in one step, so readers find it in its old or its new
    form; one that is upgraded already isn't written again. The two facts are upgraded
    at the same time, and then the reports. Returns each table's
    rows, the sum of its amounts before and after, and the trips of members.
    """
    out = []
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        for tables in (FACTS, REPORTS):
            out += pool.map(lambda name: _upgrade_table(warehouse, name, amount_type), tables)
    kind = "table_name string, row_count long, amount_before decimal(38,2), amount_after decimal(38,2), member_trips long"
    return warehouse.spark.createDataFrame(out, kind)
