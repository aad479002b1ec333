"""Similar organisation names against a comparison of all names with each other."""

from __future__ import annotations

import os
import random
from itertools import combinations
from unicodedata import normalize

import pytest

from faxsift.plans.similar_names import met_names, similar_org_names

# Made up for the test.
SPELLINGS = ["Maple Valley Elementary School", "Maple Valley Elementry School", "MAPLE  VALLEY Elementary School ", "Maple Valley Elem. School",
             "École Saint-Martin de Lyon", "École Saint Martin de Lyon", "ab", "AB", "abc", "\U0001f600\U0001f601\U0001f602\U0001f603", "", " ", None] + [
             f"{town} Unified School District Office" for town in ("Bend", "Bent", "Brent", "Trent")] + ["x y" * 2_000, "x y" * 2_000 + "z"]


def pieces(name):
    return {name[i:i + 3] for i in range(len(name) - 2)} or {name}


@pytest.mark.parametrize("tables", ["made up", "tiny", "odd"])
def test_similar_names(spark, request, tables):
    if tables == "made up":
        roster = spark.createDataFrame(list(enumerate(SPELLINGS)), "roster_id bigint, org_name string")
    else:
        roster = spark.read.parquet(os.path.join(request.getfixturevalue(tables), "site_roster.parquet"))
    first = {}
    for r in roster.orderBy("roster_id").collect():
        if name := " ".join(normalize("NFC", r.org_name or "").lower().split()):
            first.setdefault(name, r.roster_id)
    sets, want = {n: pieces(n) for n in first}, {}
    for a, b in combinations(sorted(first), 2):
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if similarity >= 0.75:
            want[a, b] = (similarity, first[a], first[b])
    rows = similar_org_names(roster).collect()
    got = {(r.name_a, r.name_b): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) and got.items() <= want.items()
    assert len(got) >= 0.9 * len(want)
    assert tables != "made up" or len(want) >= 4


def test_names_of_common_words_do_not_all_meet(spark):
    """Names that share only 'school district' and the like are not compared with each other, and no similar pair is missed."""
    letters = random.Random(7)
    # Made up for the test.
    own = ["".join(letters.choices("abcdefghijklmnoprstuvw", k=9)) for _ in range(600)]
    own += [name[:-1] + "x" for name in own[:20]]
    long = [" ".join("".join(letters.choices("aeioklmnrst", k=7)) for _ in range(40)) for _ in range(60)]
    sets = [pieces(name) for name in [f"cedar {name} school district" for name in own] + long + [f"{long[0]} annex"]]
    names = spark.createDataFrame(list(enumerate(map(list, sets))), "key bigint, pieces array<string>")
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])}
    met = [tuple(sorted(r)) for r in met_names(names, 0.75).collect()]
    assert len(similar) >= 21 and similar <= set(met)
    assert len(met) == len(set(met)) <= 2 * len(similar)
