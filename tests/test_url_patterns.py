"""URL patterns against merging them one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from faxsift.operators.url_patterns import fax_url_patterns
from faxsift.plans import catalog


def merged(rows: list, least: int) -> list:
    pages, hits = Counter(), Counter()
    for url, hit in rows:
        found = re.match(r"(?s).*?://[^/?#]*(/[^?#]*)?", url)
        parts = tuple(p for p in re.sub("[0-9]+", "0", (found and found[1] or "").lower()).split("/") if p)
        pages[parts] += 1
        hits[parts] += hit
    for depth in range(max(map(len, pages), default=0), 0, -1):
        for parts in [p for p in pages if len(p) == depth and pages[p] < least]:
            pages[parts[:-1]] += pages.pop(parts)
            hits[parts[:-1]] += hits.pop(parts)
    return sorted(("/" + "/".join(p), n, hits[p], hits[p] / n) for p, n in pages.items())


def test_patterns_of_invented_urls(spark):
    rng = random.Random(3)
    rows = [("http://h.ex/" + "/".join(rng.choices(["Staff7", "a", "b12", "", "c"], [9, 6, 3, 1, 1], k=rng.randint(0, 6))) + rng.choice(["", "?x=/1", "#/y"]),
             rng.random() < 0.3) for _ in range(600)]
    rows += [("no url/a/b", True), ("http://h.ex", False), ("http://h.ex/S12/Staff7?x=1", True), ("x://y" + "/deep" * 60, True)]
    table = spark.createDataFrame(rows, "url string, hit boolean")
    for least in (1, 20):
        assert sorted(map(tuple, fax_url_patterns(table, least).collect())) == merged(rows, least)
    assert fax_url_patterns(table.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_patterns_of_stored_pages(spark, request, tables):
    folder = request.getfixturevalue(tables)
    urls = {r.fetch_id: r.url for r in catalog.crawl_run(spark, folder).heads.collect()}
    hits = {r.fetch_id for r in catalog.page_faxes(spark, folder).collect()}
    rows = [(urls[r.fetch_id], r.fetch_id in hits) for r in catalog.page_title(spark, folder).collect()]
    assert sorted(map(tuple, catalog.fax_url_patterns(spark, folder).collect())) == merged(rows, 20)
