"""Exact and near duplicates against direct comparison of all texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from faxsift.llm.bitcodes import golomb_decode, golomb_encode, golomb_width, pack_bits, unpack_bits
from faxsift.llm.components import component_roots
from faxsift.llm.exact_dedup import exact_duplicates
from faxsift.llm.simhash import _link_group, flips, fingerprint_links, near_duplicates


def same_rows(df, expected) -> bool:
    return sorted((tuple(r) for r in df.collect()), key=repr) == sorted(expected, key=repr)


def fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(values: list[int], most: int) -> dict[int, int]:
    """Each value's representative when values up to ``most`` bits apart are linked."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in root:
        for b in root:
            if bin(a ^ b).count("1") <= most:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in root}


def test_exact_duplicates(docs, texts):
    normal = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in texts]
    groups = defaultdict(list)
    for i, t in normal:
        groups[t].append(i)
    expected = []
    for i, t in normal:
        keep = min((x for x in groups[t] if x is not None), default=None)
        expected.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    got = exact_duplicates(docs.withColumn("keep_id", F.lit(1)).withColumn("digest", F.lit(2)))
    assert same_rows(got, expected)
    assert sum(not r[3] for r in expected) > 20


def test_near_duplicates(docs, texts):
    prints = [(i, fingerprint(t)) for i, t in texts]
    root = components([p for _, p in prints], 4)
    smallest = {}
    for i, p in prints:
        if i is not None:
            smallest[root[p]] = min(i, smallest.get(root[p], i))
    got = near_duplicates(docs.withColumn("fingerprint", F.lit(1)).withColumn("component_id", F.lit(2)))
    assert same_rows(got, [(i, f"{p:016x}", smallest.get(root[p])) for i, p in prints])
    assert len(set(root.values())) < len(root)


def test_links_join_all_fingerprints_within_four_bits(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    masks = flips(64, 4 - 2)
    values = np.unique(np.concatenate([centres, *(centres ^ rng.choice(masks) ^ rng.choice(masks) for _ in range(12))]))
    links = fingerprint_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint"), 4)
    roots = {r["node"]: r["parent"] for r in component_roots(links).collect()}
    expected = components(values.tolist(), 4)
    groups = defaultdict(set)
    for v, signed in zip(values.tolist(), values.view(np.int64).tolist()):
        groups[expected[v]].add(roots.get(signed, signed))
    assert all(len(g) == 1 for g in groups.values())
    assert len({g for s in groups.values() for g in s}) == len(groups)


def test_value_slices_find_the_same_links(monkeypatch):
    import pyarrow as pa

    from faxsift.llm import simhash

    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 2**59, 40, dtype=np.uint64)[:, None] ^ rng.choice(flips(60, 2), 8)[None, :])
    table = pa.table({"fingerprint": prints.view(np.int64), "prefix": np.zeros(len(prints), np.int64)})
    whole = _link_group(table, 4, 2)
    monkeypatch.setattr(simhash, "VALUES_PER_STEP", 20_000)
    assert whole.num_rows and _link_group(table, 4, 2).equals(whole)


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame([], "fingerprint bigint"), 3)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, 100 + i) for i in range(1, 50)]
    links = spark.createDataFrame(chain + star + star + [(7, 7)], "node bigint, parent bigint")
    got = {r["node"]: r["parent"] for r in component_roots(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 50)}


def test_empty_tables(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("width", [0, 1, 7, 13, 40, 64])
def test_packed_bits_round_trip(width):
    values = np.random.default_rng(width).integers(0, 2**64, 501, dtype=np.uint64) & np.uint64((1 << width) - 1)
    assert np.array_equal(unpack_bits(pack_bits(values, width), width, len(values)), values)


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_golomb_codes_round_trip(count):
    values = np.unique(np.random.default_rng(count).integers(0, 1 << 40, count, dtype=np.uint64))
    width = golomb_width(40, count)
    data = golomb_encode(values, width)
    assert np.array_equal(golomb_decode(data, width, len(values)), values)
    assert len(data) <= 8 + len(values) * (width + 3) / 8
