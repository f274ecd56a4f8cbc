"""Days on which a daily count moves to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_runs(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into runs of constant level: first and last place of each.

    The cut has the smallest sum of squared deviations from the runs' means plus, per run, twice the noise
    times the logarithm of the length. The noise is half the mean squared step between neighbours. Ties go to
    fewer runs, then to the earlier end of the first run that differs.
    """
    days = len(counts)
    steps = np.diff(counts)
    penalty = float((steps ** 2).mean()) * np.log(days) if days > 1 else 0.0
    centred = counts - counts.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(centred ** power)]) for power in (1, 2))
    # Rounding must not decide between equal costs.
    alike = 1e-9 * (squares[-1] + penalty)
    cost, runs, last = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    for start in range(days - 1, -1, -1):
        ends = np.arange(start + 1, days + 1)
        deviation = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(deviation, 0) + penalty + cost[ends]
        cheapest = ends[total <= total.min() + alike]
        end = cheapest[np.argmin(runs[cheapest])]
        cost[start], runs[start], last[start] = total[end - start - 1], runs[end] + 1, end - 1
    out, start = [], 0
    while start < days:
        out.append((start, int(last[start])))
        start = out[-1][1] + 1
    return out


def level_changes(daily: DataFrame, by: str, day: str, count: str) -> DataFrame:
    """Runs of days with a constant level per group: ``by, first_day, last_day, level``.

    ``daily`` has one row per group and day; missing days between the first and the last day of any group
    count zero. A group's series is as long as the calendar, so one task can take it.
    """
    span = daily.select(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = pd.Timestamp(rows["first"].iloc[0]), pd.Timestamp(rows["last"].iloc[0])
        places = (pd.to_datetime(rows[day]) - first).dt.days.to_numpy()
        series = np.zeros((last - first).days + 1)
        series[places] = rows[count].to_numpy()
        found = best_runs(series)
        when = lambda place: (first + pd.Timedelta(days=place)).date()
        return pd.DataFrame({by: [rows[by].iloc[0]] * len(found), "first_day": [when(a) for a, _ in found], "last_day": [when(b) for _, b in found],
                             "level": [series[a:b + 1].mean() for a, b in found]})

    ranged = daily.withColumn("_span", span).select(by, day, count, F.col("_span.first").alias("first"), F.col("_span.last").alias("last"))
    return ranged.groupBy(by).applyInPandas(cut, f"{by} string, first_day date, last_day date, level double")
