"""Pass on each export line once as purchases arrive, without remembering it for ever.

A line delivered again within ``KEEP_DAYS`` of its last passed row is dropped; later than that it is passed on
again. The state holds the time of the last passed row of each line, for blocks of lines of one file together.
It lies in Spark's checkpointed state store and goes when the time of a whole block is over.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopgraph.sources.tables import PURCHASE_RECORDS_SCHEMA
from shopgraph.streaming.incremental import process_available, record_stream
from shopgraph.streaming.versioned import read_appended

KEEP_DAYS = 31
# Rows may arrive this much behind the newest row of earlier batches.
DISORDER = "1 day"
# Lines of a file that share one state.
BLOCK_LINES = 4096
DAY_MICROS = 86_400_000_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _pass_on(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, keep_micros: int) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    passed = dict(zip(*state.get, strict=True)) if state.exists else {}
    rows = pd.concat(list(batches), ignore_index=True)
    lines, times = rows["line_no"].tolist(), rows["received_micros"].tolist()
    kept = []
    for i in rows["received_micros"].argsort(kind="stable").tolist():
        last = passed.get(lines[i])
        if last is None or times[i] > last + keep_micros:
            passed[lines[i]] = times[i]
            kept.append(i)
    newest = max(passed.values())
    live = {line: time for line, time in passed.items() if time + keep_micros >= min(times)}
    state.update((list(live), list(live.values())))
    state.setTimeoutTimestamp(max((newest + keep_micros) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    if kept:
        yield rows.iloc[kept].drop(columns=["received_micros", "block"])


def first_deliveries(stream: DataFrame, keep_days: int = KEEP_DAYS, disorder: str = DISORDER) -> DataFrame:
    """The rows of ``stream`` that are passed on, all columns as stored.

    Rows come in the order of ``received_at``, up to ``disorder`` late. Of rows with the same ``source_file`` and
    ``line_no``, the first is passed on, and a later one only if it is received more than ``keep_days`` after the
    last passed one. How the stream is cut into batches makes no difference.
    """
    columns = PURCHASE_RECORDS_SCHEMA.fieldNames()
    keyed = stream.withWatermark("received_at", disorder).withColumns(
        {"received_micros": F.unix_micros("received_at"), "block": F.floor(F.col("line_no") / BLOCK_LINES)})
    keep_micros = keep_days * DAY_MICROS
    return keyed.groupBy("source_file", "block").applyInPandasWithState(
        lambda key, batches, state: _pass_on(key, batches, state, keep_micros), PURCHASE_RECORDS_SCHEMA, "lines array<bigint>, times array<bigint>",
        "append", GroupStateTimeout.EventTimeTimeout).select(*columns)


def run_first_deliveries(spark: SparkSession, source_dir: str, state_dir: str, files_per_trigger: int | None = None, least_tasks: int = 1) -> None:
    """Append the rows to pass on from the files that have arrived; goes on from its checkpoint after a stop.

    The lines are dealt over as many tasks as the session's shuffle partitions, or over ``least_tasks`` if that
    is more. The first run fixes the number, so it should suit the largest batches to come.
    """
    passed = first_deliveries(record_stream(spark, source_dir, files_per_trigger))
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(max(int(before), least_tasks)))
    try:
        process_available(passed, f"{state_dir}/first_deliveries", f"{state_dir}/_checkpoint/first_deliveries", "append")
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def first_deliveries_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """All rows passed on so far."""
    return read_appended(spark, f"{state_dir}/first_deliveries")
