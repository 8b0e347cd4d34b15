from pyspark.sql import functions as F

from ridemart import queries
from ridemart.plans import quality
from ridemart.plans.model import Star
from tests.conftest import data_dir


def test_merge_history_counts_only_real_corrections(spark):
    rows = [(1, "2020-01-01", "a", "x"), (2, "2020-01-01", "a", "y"), (3, "2020-01-02", "a", "y"), (4, "2020-01-03", "a", None)]
    out = quality.trip_merge_history(spark.createDataFrame(rows, "record_id long, delivered_on string, trip_id string, v string"))
    assert tuple(out.first()) == ("a", 3, 2, 1, "2020-01-01", "2020-01-03", "2020-01-03")


def test_churn_counts_every_rider_with_a_start_date_once(spark):
    source = data_dir("odd")
    out = queries.rider_churn_by_cohort(spark, source)
    riders = Star.from_dir(spark, source).dim_riders().filter("account_start_date IS NOT NULL").count()
    total, churned, never = out.agg(F.sum("riders"), F.sum("churned"), F.sum("never_rode")).first()
    assert total == riders and 0 < churned <= total - never
