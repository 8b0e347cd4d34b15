"""Tables kept by streams: right after any batch, and read from few files however many there were."""

import re

from pyspark.sql.types import StructType

from ridemart.streaming.upserts import UpsertLog

SCHEMA = StructType().add("id", "long").add("name", "string").add("total", "long")


def test_snapshots_bound_what_is_read(spark, tmp_path):
    log, expected = UpsertLog(str(tmp_path / "log"), ["id", "name"], SCHEMA, batches=3), {}
    assert log.table(spark).count() == 0
    for batch in range(11):
        rows = [(k, None if k == 2 else "x", batch) for k in range(4) if (batch + k) % 3]
        log.write_batch(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch)
        expected |= {r[:2]: r[2] for r in rows}
        table = log.table(spark)
        assert {(r.id, r.name): r.total for r in table.collect()} == expected
    # Of the eleven batches only those after the last snapshot are read.
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*batch#\d+L? > 8\)", plan)


def test_retried_batches_and_unfinished_snapshots(spark, tmp_path, monkeypatch):
    log = UpsertLog(str(tmp_path / "log"), ["id"], SCHEMA, batches=2)
    batch = lambda total: spark.createDataFrame([(1, "x", total)], SCHEMA)
    log.write_batch(batch(1), 0)
    # The stream stops after it wrote a snapshot and before it listed it.
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", None)
        try:
            log.write_snapshot(spark, 0)
        except TypeError:
            pass
    log.write_batch(batch(2), 1)
    log.write_batch(batch(2), 1)
    assert [r.total for r in log.table(spark).collect()] == [2]
    log.write_batch(batch(3), 2)
    assert [r.total for r in log.table(spark).collect()] == [3]
