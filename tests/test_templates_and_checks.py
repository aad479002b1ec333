"""Template numbers and numbers at the time of a check, against direct computation."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faxsift.functions.markup import text_pieces
from faxsift.functions.patterns import PHONE
from faxsift.functions.urls import host_key, lookup_key
from faxsift.plans import catalog


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_template_numbers(spark, request, tables):
    folder = request.getfixturevalue(tables)
    run = catalog.crawl_run(spark, folder)
    pages = (run.fetches.join(run.snapshot_pages, "fetch_id").dropDuplicates(["fetch_id"])
             .select("fetch_id", "html", host_key(F.col("url")).alias("host")).collect())
    blocks = {p.fetch_id: [re.sub(r"\s+", " ", b) for b in text_pieces(p.html)] for p in pages}
    total = Counter(p.host for p in pages)
    seen = Counter((p.host, b) for p in pages for b in set(blocks[p.fetch_id]))
    spans = defaultdict(list)
    for p in pages:
        owner = [i for i, b in enumerate(blocks[p.fetch_id]) for _ in range(len(b) + 1)]
        for m in re.finditer(PHONE.replace(r"\p{Nd}", r"\d"), " ".join(blocks[p.fetch_id])):
            parts = {blocks[p.fetch_id][owner[i]] for i in range(m.start(), m.end())}
            fixed = all(seen[p.host, b] >= max(3, total[p.host] / 10) for b in parts)
            spans[p.fetch_id, re.sub(r"\D", "", m[0])].append((p.host, fixed))
    want = []
    for r in catalog.page_faxes(spark, folder).collect():
        found = spans[r.fetch_id, r.digits]
        want.append((r.fetch_id, r.digits, found[0][0], "template" if all(f for _, f in found) else "page"))
    got = [tuple(r) for r in catalog.template_numbers(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    assert tables == "tiny" or {r[3] for r in got} == {"template", "page"}


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_numbers_when_checked(spark, request, tables):
    folder = request.getfixturevalue(tables)
    run = catalog.crawl_run(spark, folder)
    line = lambda d: d[1:] if len(d) == 11 and d[0] == "1" else d
    numbers = {r.fetch_id: {line(d) for d in r.digits} for r in run.facts.select("fetch_id", "ranked.digits").collect()}
    fetches = run.fetches.select("fetch_id", "fetched_at", lookup_key(F.col("url")).alias("key")).distinct().collect()
    key_of, history = {r.fetch_id: r.key for r in fetches}, defaultdict(list)
    for r in fetches:
        history[r.key].append((r.fetched_at, r.fetch_id))
    pages = defaultdict(dict)
    for v in catalog.site_visits(spark, folder).filter("outcome = 'ok'").orderBy("page_rank").collect():
        pages[v.roster_id].setdefault(key_of[v.final_fetch_id], v.page_rank)
    want = []
    for c in spark.read.parquet(os.path.join(folder, "fax_verifications.parquet")).collect():
        valid = [max((v for v in history[k] if v[0] <= c.verified_at), default=None) for k in pages[c.roster_id]]
        valid = [v for v in valid if v]
        number = line("".join(x for x in c.number if x.isdecimal()))
        showing = [v for v in valid if number in numbers.get(v[1], ())]
        first = (showing[0][1], showing[0][0]) if showing else (None, None)
        want.append((c.verification_id, len(valid), bool(showing) if valid else None, *first))
    got = [tuple(r) for r in catalog.numbers_when_checked(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({r[2] for r in got}) > 1
