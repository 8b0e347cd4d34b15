"""An upgraded warehouse has cents and membership flags, and is not upgraded twice."""

from pyspark.sql import functions as F

from ridemart.plans import model, pipeline, reports
from ridemart.plans.model import Star
from ridemart.plans.upgrade import UPGRADED, upgrade_warehouse
from ridemart.sources.warehouse import Warehouse
from tests.conftest import as_bag, data_dir


def test_upgrade_changes_six_tables_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), "upgraded")
    pipeline.rebuild(spark, data_dir("odd"), wh)
    plain = wh.latest()
    first = {r.table_name: r for r in upgrade_warehouse(wh).collect()}
    upgraded = wh.latest()
    assert {t for t in plain if plain[t] != upgraded[t]} == set(UPGRADED) == set(first)
    star = Star.from_dir(spark, data_dir("odd"), amount_type="decimal(14,2)")
    payments = star.fact_payments()
    assert as_bag(wh.table("fact_payments").collect()) == as_bag(payments.collect())
    assert as_bag(wh.table("gold_payments_per_age").collect()) == as_bag(reports.spend_by_signup_age(payments).collect())
    trips = star.trips_enriched().select(*model.FACT_TRIPS_COLUMNS, "is_member")
    assert as_bag(wh.table("fact_trips").collect()) == as_bag(trips.collect())
    assert first["fact_trips"].member_trips == trips.filter("is_member").count()
    assert first["fact_payments"].amount_after == payments.agg(F.sum("amount")).first()[0] != first["fact_payments"].amount_before
    again = {r.table_name: r for r in upgrade_warehouse(wh).collect()}
    assert wh.latest() == upgraded
    assert all(r.amount_before == r.amount_after == first[t].amount_after for t, r in again.items())
