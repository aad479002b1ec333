"""Outages, looking back along timelines, and spelling hints, against direct computation."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from faxsift.operators import spelling
from faxsift.operators.spelling import website_typo_hints
from faxsift.operators.timelines import HOST_OUTAGES_SQL, host_outages, latest_value
from faxsift.session import stage_table
from faxsift.sources.tables import read_table

T = datetime(2026, 3, 1)


def test_latest_value_across_hours(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("ab"), T + timedelta(minutes=rng.randint(0, 900)), rng.choice([None, i])) for i in range(300)]
    events = spark.createDataFrame(rows, "id bigint, key string, at timestamp, seen bigint")
    for before in (False, True):
        got = {r.id: r.last for r in latest_value(events, "key", ["at", "id"], F.col("seen"), "last", before).collect()}
        known = {}
        for i, key, _, seen in sorted(rows, key=lambda r: (r[2], r[0])):
            if before:
                assert got[i] == known.get(key)
            known[key] = known.get(key) if seen is None else seen
            if not before:
                assert got[i] == known.get(key)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_host_outages_equal_their_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    db.execute(f"CREATE VIEW crawl_fetches AS SELECT * FROM read_parquet('{folder}/crawl_fetches.parquet')")
    want = db.execute(f"SELECT first_fetch_id, host, epoch_us(started_at), epoch_us(ended_at), failures, pages FROM ({HOST_OUTAGES_SQL})").fetchall()
    got = host_outages(read_table(spark, folder, "crawl_fetches"))
    got = got.withColumn("started_at", F.unix_micros("started_at")).withColumn("ended_at", F.unix_micros("ended_at"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(want) > 5


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_typo_hints_equal_comparing_all_hosts(spark):
    """Invented hosts: some answer, others are their misspellings or something else."""
    rng = random.Random(8)
    good = ["".join(rng.choices("abcde", k=rng.randint(2, 6))) + ".ex" for _ in range(60)] + ["x" * 200 + ".ex"]
    bad = ["".join(rng.choices("abcde", k=rng.randint(2, 7))) + ".ex" for _ in range(60)] + ["x" * 201 + ".ex", "y" * 700 + ".ex", "a.b"]
    fetches = [(f"http://{h}/p", 404) for h in good] + [(f"HTTP://WWW.{h}", None) for h in bad] + [("no host", 200), (None, 200)]
    roster = [(i, f"www.{h}/x") for i, h in enumerate(bad + bad[:5] + good)] + [(900, "never-fetched.ex"), (901, None)]
    got = website_typo_hints(spark.createDataFrame(roster, "roster_id bigint, website string"),
                             spark.createDataFrame(fetches, "url string, status int"))
    sites, want = defaultdict(int), set()
    for h in bad + bad[:5]:
        sites[h] += 1
    for h in set(bad) - set(good):
        near = {g: edits(h, g) for g in set(good) if abs(len(g) - len(h)) < 3}
        want |= {(h, g, n, sites[h]) for g, n in near.items() if n == min(near.values()) <= 2}
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len({n for _, _, n, _ in want}) == 2


def test_shortened_hosts_are_not_broadcast(spark, monkeypatch):
    """Few hosts look small enough to broadcast, but their shortened versions are hundreds of times as many."""
    plans = []

    def staged(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage_table(df, label)

    monkeypatch.setattr(spelling, "stage_table", staged)
    roster = spark.createDataFrame([(1, "scool.ex")], "roster_id bigint, website string")
    fetches = spark.createDataFrame([("http://school.ex/", 200), ("http://scool.ex/", None)], "url string, status int")
    assert [tuple(r) for r in website_typo_hints(roster, fetches).collect()] == [("scool.ex", "school.ex", 1, 1)]
    joins = [line for plan in plans for line in plan.splitlines() if "Join [short" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
