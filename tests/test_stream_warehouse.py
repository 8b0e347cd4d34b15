"""A warehouse fed by deliveries in any order equals one built from all rows at once."""

from ridemart.plans.pipeline import JOB_ORDER, rebuild
from ridemart.sources.warehouse import Warehouse
from ridemart.streaming.warehouse import update_warehouse
from tests.conftest import as_bag, data_dir


def test_trips_wait_for_their_riders(spark, tmp_path):
    source, incoming, state = data_dir("odd"), tmp_path / "incoming", str(tmp_path / "state")
    halves = {t: spark.read.parquet(f"{source}/{t}.parquet").randomSplit([1.0, 1.0], seed=4) for t in ("trips", "riders", "payments")}
    deliver = lambda rows, name: rows.coalesce(1).write.parquet(str(incoming / f"{name}.parquet"))
    streamed, whole = (Warehouse(spark, str(tmp_path / name), name) for name in ("streamed", "whole"))
    deliver(halves["trips"][0], "trips-1")
    deliver(halves["riders"][0], "riders-1")
    first = {r.table_name: r for r in update_warehouse(spark, str(incoming), state, streamed).collect()}
    assert first["bronze_trips"].row_count > first["fact_trips"].row_count > 0 == first["fact_payments"].row_count
    deliver(halves["payments"][1], "payments-1")
    deliver(spark.read.parquet(f"{source}/stations.parquet"), "stations")
    for table, rows in halves.items():
        deliver(rows[table != "payments"], f"{table}-2")
    last = update_warehouse(spark, str(incoming), state, streamed).collect()
    rebuild(spark, source, whole)
    for name in JOB_ORDER:
        assert as_bag(streamed.table(name).collect()) == as_bag(whole.table(name).collect()), name
    # Without new deliveries nothing changes.
    assert as_bag(update_warehouse(spark, str(incoming), state, streamed).collect()) == as_bag(last)
