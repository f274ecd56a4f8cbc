"""Incremental jobs reach the batch answer across a stop and a restart, without double counting."""

import datetime as dt
from shopgraph.operators import stats
from shopgraph.sources.tables import PURCHASE_RECORDS_SCHEMA


def _rows(start, n, hot_every=3):
    out = []
    for i in range(start, start + n):
        cid = "0" if i % hot_every == 0 else str(i % 11)
        category = ["Books", "Toys", "", None, "Home Goods"][i % 5]
        amount = ["12.50", "NA", "7", "-3.25"][i % 4]
        received = dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)
        out.append((cid, None, None, None, None, None, None, None, amount, category, None, None, f"f{i // 10}.csv", i, received))
    return out


def test_deliveries_are_dealt_over_enough_tasks(spark, scratch_dir):
    """The first run fixes the number of tasks; a later one goes on with it and drops what was passed on."""
    import os

    from shopgraph.streaming import deliveries

    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for tasks in (11, 1):
        spark.createDataFrame(_rows(0, 60), PURCHASE_RECORDS_SCHEMA).write.mode("append").parquet(landing)
        deliveries.run_first_deliveries(spark, landing, state, least_tasks=tasks)
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert deliveries.first_deliveries_table(spark, state).count() == 60
    parts = [name for name in os.listdir(f"{state}/_checkpoint/first_deliveries/state/0") if name.isdigit()]
    assert len(parts) == 11
