"""Jobs whose result SQL can state, compared with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from faxsift.operators import crawl_stats, fetches, roster
from faxsift.plans import catalog

TABLES = ("site_roster", "crawl_fetches", "crawl_batches", "fax_verifications")

CASES = {
    "url_normalize": roster.URL_NORMALIZE_SQL,
    "roster_validation": roster.ROSTER_VALIDATION_SQL,
    "duplicate_roster_sites": roster.DUPLICATE_ROSTER_SITES_SQL,
    "host_key_groups": roster.HOST_KEY_GROUPS_SQL,
    "fetch_dedup": fetches.FETCH_DEDUP_SQL,
    "fetch_snapshot": fetches.FETCH_SNAPSHOT_SQL,
    "url_fetch_history": crawl_stats.URL_FETCH_HISTORY_SQL,
    "late_fetch_audit": crawl_stats.LATE_FETCH_AUDIT_SQL,
    "crawl_coverage": crawl_stats.CRAWL_COVERAGE_SQL,
    "host_fetch_stats": crawl_stats.HOST_FETCH_STATS_SQL,
}


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    want, cols = duck(folder, CASES[name])
    df = getattr(catalog, name)(spark, folder)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
    assert len(got) == len(exp)
    assert got == exp
    assert len(got) > 0
