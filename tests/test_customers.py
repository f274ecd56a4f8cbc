"""Analyses whose results SQL can't state, against brute force over small made-up tables."""

import collections
import datetime as dt
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopgraph.functions import parse_amount
from shopgraph.operators.change_points import best_runs
from shopgraph.operators.history import last_known
from shopgraph.operators.linked import _densest, closeness, core_numbers
from shopgraph.operators import spend
from shopgraph.operators.spelling import replace_spellings, spelling_key, unified_spellings
from shopgraph.plans import customers
from shopgraph.plans.exports import export_date
from shopgraph.session import Scratch
from shopgraph.sources.tables import PURCHASE_RECORDS_SCHEMA, purchase_records
from shopgraph.streaming.deliveries import first_deliveries_table, run_first_deliveries


def test_last_known_across_slices(spark):
    rows = [(c, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=7 * i), "f", i, v)
            for i, (c, v) in enumerate(zip("aabacab" * 9, [None, "5", None, "NA", None, None, "7", None, None] * 7))]
    df = spark.createDataFrame([*rows, (None, rows[5][1], "f", 99, None), (None, rows[5][1], "f", 98, "3")], "who string, at timestamp, file string, no long, v string")
    latest, expected = {}, {99: None, 98: "3"}
    for who, _, _, no, v in rows:
        latest[who] = v if v not in (None, "NA") else latest.get(who)
        expected[no] = latest[who]
    for seconds in (600, 3600, 10**6):
        got = last_known(df, "v", F.col("v").isNotNull() & (F.col("v") != "NA"), "who", ["at", "file", "no"], "then", seconds)
        assert {r.no: r.then for r in got.collect()} == expected


def test_quantiles_of_any_range(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = purchase_records(spark, base).select(F.trunc(export_date(), "month").alias("m"), parse_amount("amount").cast("double").alias("a")).dropna().collect()
    for r in customers.spend_quantiles_by_period(spark, base).collect():
        values = np.array([x.a for x in rows if r.first_month <= x.m <= r.last_month])
        assert r.n == len(values)
        for name, q in customers.QUANTILES.items():
            assert r[name] in values
            assert (values < r[name]).sum() <= (q + 0.01) * r.n and (values > r[name]).sum() <= (1 - q + 0.01) * r.n


@pytest.mark.parametrize("series", [[3], [4] * 9, [0, 0, 0, 9, 9, 9, 9], [1, 5, 1, 5, 1, 5], [0, 7, 0, 0, 7, 0, 0, 0], [2, 2, 3, 20, 21, 19, 4, 4]])
def test_best_runs_by_trying_all_cuts(series):
    x = np.array(series, float)
    penalty = 2 * (np.diff(x) ** 2).mean() / 2 * math.log(len(x)) if len(x) > 1 else 0

    def cost(ends):
        parts = [x[a:b] for a, b in itertools.pairwise([0, *ends])]
        return round(sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), 9), len(ends), ends

    cuts = ([*inner, len(x)] for k in range(len(x)) for inner in itertools.combinations(range(1, len(x)), k))
    assert [b + 1 for _, b in best_runs(x)] == min(map(cost, cuts))[2]


def random_links(spark, seed):
    random.seed(seed)
    found = {(min(random.randrange(25), random.randrange(25)), random.randrange(18)) for _ in range(110)} | {(i, j) for i in range(40, 45) for j in range(40, 44)}
    return found, spark.createDataFrame(sorted(found), "customer long, part long")


def test_core_numbers_by_peeling(spark):
    links, df = random_links(spark, 1)
    left, cores, k = {("customer", c) for c, _ in links} | {("part", p) for _, p in links}, {}, 0
    while left:
        degree = collections.Counter(x for c, p in links if {("customer", c), ("part", p)} <= left for x in (("customer", c), ("part", p)))
        loose = {x for x in left if degree[x] <= k}
        cores |= dict.fromkeys(loose, k)
        left -= loose
        k += not loose
    assert {(r.kind, r.node): r.core for r in core_numbers(df).collect()} == cores
    assert core_numbers(df.limit(0)).count() == 0


def test_closeness_by_many_steps(spark):
    links, df = random_links(spark, 2)
    parts_of, customers_of = collections.defaultdict(list), collections.defaultdict(list)
    for c, p in links:
        parts_of[c].append(p), customers_of[p].append(c)
    start = min(customers_of, key=lambda p: (-len(customers_of[p]), p))
    now, score = {start: 1.0}, collections.Counter()
    for step in range(200):
        after = collections.Counter()
        for part, share in now.items():
            score[part] += share * 0.15 * 0.85 ** step
            for c in customers_of[part]:
                for p in parts_of[c]:
                    after[p] += share / len(customers_of[part]) / len(parts_of[c])
        now = after
    got = {r.part: r.score for r in closeness(df.select("part", "customer")).collect()}
    assert got.keys() == score.keys() and all(abs(got[p] / score[p] - 1) < 1e-3 for p in got) and abs(sum(got.values()) - 1) < 1e-6
    assert closeness(df.select("part", "customer").limit(0)).count() == 0


def test_spellings(spark):
    texts = ["Café", "café ", "CAFÉ", "Café", "Cafe", "straße", "STRASSE", "a  b", "A B", " ", "", "\x1f", None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "v string, i int")
    found = unified_spellings(df, ["v"])
    unified = {r.value: r.unified for r in found.collect()}
    assert unified == {"Café": "Café", "café ": "Café", "CAFÉ": "Café", "Cafe": "Cafe", "straße": "STRASSE", "STRASSE": "STRASSE",
                       "a  b": "A B", "A B": "A B", " ": "", "": "", "\x1f": "\x1f"}
    cleaned = replace_spellings(df, found, ["v"])
    assert {r.i: r.v for r in cleaned.collect()} == {i: unified.get(t) for i, t in enumerate(texts)}
    assert all(r.value == r.unified for r in unified_spellings(cleaned, ["v"]).collect()) and spelling_key("ǅ") == spelling_key("ǆ")


def test_deliveries_are_passed_on_once_a_month(spark, scratch_dir):
    """The same made-up deliveries in one batch, and in several with a stop after each."""
    start = dt.datetime(2026, 1, 1)
    random.seed(4)
    rows = sorted((start + dt.timedelta(days=random.choice([0, 1, 15, 31, 32, 46, 62, 63, 64, 100])), f"f{random.randrange(3)}", random.choice([2, 3, 9000])) for _ in range(150))
    last, expected = {}, []
    for at, file, line in rows:
        if (file, line) not in last or at > last[file, line] + dt.timedelta(days=31):
            last[file, line] = at
            expected.append((file, line, at))
    fields = [f.name for f in PURCHASE_RECORDS_SCHEMA][:12]
    df = spark.createDataFrame([(*["x", None] * 6, file, line, at) for at, file, line in rows], PURCHASE_RECORDS_SCHEMA)
    for name, cuts in (("one", [0, 400]), ("many", [0, 10, 32, 50, 400])):
        for a, b in itertools.pairwise(cuts):
            df.where(F.col("received_at").between(start + dt.timedelta(days=a), start + dt.timedelta(days=b, seconds=-1))).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}/in")
            run_first_deliveries(spark, f"{scratch_dir}/{name}/in", f"{scratch_dir}/{name}/state")
        got = first_deliveries_table(spark, f"{scratch_dir}/{name}/state")
        assert sorted((r.source_file, r.line_no, r.received_at) for r in got.collect()) == sorted(expected)
        assert got.columns == [*fields, "source_file", "line_no", "received_at"] and got.where("c2 IS NOT NULL OR gender IS NULL").count() == 0


def test_groups_are_compared_within_and_across_stretches(spark, monkeypatch):
    """Values are compared stretch by stretch and part by part; only totals of stretches are ever paired."""
    pick = random.Random(5)
    rows = [(c, g, pick.choice([-250, -1, 0, 3, 99, 100, 101, 5000]) + pick.randrange(3) / 4) for c in "xy" for g in "abcd" for _ in range(pick.randrange(1, 30))]
    table = pa.table({"kind": ["x"] * 5, "who": list("babca"), "amount": [1.0, 1.0, 2.0, 3.0, 4.0], "n": [2, 3, 1, 4, 1]})
    for cells in (1, 1000):
        monkeypatch.setattr(spend, "TABLE_CELLS", cells)
        assert spend._wins_in_block(table, "kind", "who", "amount").to_pylist() == [
            {"kind": "x", "a": a, "b": b, "wins": wins} for a, b, wins in (("a", "b", 3 * 2 + 2 * 3), ("a", "c", 2 * 4), ("b", "c", 0))]
    df = spark.createDataFrame([*rows, (None, "a", 1.0), ("x", None, 1.0), ("x", "a", None)], "kind string, who string, amount double")
    expected = {}
    for kind, (a, b) in itertools.product("xy", itertools.combinations("abcd", 2)):
        first, second = ([v for c, g, v in rows if (c, g) == (kind, who)] for who in (a, b))
        wins = sum((p > q) + (p == q) / 2 for p in first for q in second)
        expected[kind, a, b] = (len(first), len(second), pytest.approx(wins / len(first) / len(second)))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in spend.compare_groups(df, "kind", "who", "amount").collect()} == expected


def test_dealt_links_are_not_shuffled_again(spark):
    links = spark.createDataFrame([(c, p) for c in range(20) for p in range(c)], "customer long, part long")
    scratch = Scratch(spark, "links")
    dealt = scratch.write_dealt(links, "part")
    widths = dealt.groupBy("part").count()
    assert "Exchange" not in widths._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in widths.collect()} == {(p, 19 - p) for p in range(19)}
    scratch.clear()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("dealt_")]


def test_cores_are_looked_up_without_sorting_links(spark):
    links = spark.createDataFrame([(c, p) for c in range(20) for p in range(c)], "customer long, part long")
    scratch = Scratch(spark, "links")
    dealt = scratch.write_dealt(links, "part")
    step = _densest(dealt, "customer", scratch.write(dealt.groupBy("part").agg(F.count("*").alias("core"))))
    assert "ShuffledHashJoin" in step._jdf.queryExecution().executedPlan().toString()
    assert step.count() == 19
    scratch.clear()
