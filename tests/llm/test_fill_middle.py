"""Fill-in-the-middle texts against a plain-Python version."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from faxsift.llm import fill_middle

ODD = ["<S> in the text", "<", "<S", "a<Pb>", "é<<ab", "日本 go\x00on", "x" * 3000, "Ab1cD " * 500]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark, docs, texts):
    rows = texts + [(1000 + i, t) for i, t in enumerate(ODD * 10)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("output", F.lit("clash"))
    made = fill_middle.fill_in_middle(table)
    restored = made.select(
        "*", fill_middle.restored_column(F.col("output"), F.col("form")).alias("restored"),
        fill_middle.restored_column(F.col("output"), F.col("form"), digest_only=True).alias("digest"),
    ).collect()
    got = sorted((tuple(r)[:6] for r in restored), key=repr)
    assert got == sorted((expected(i, t) for i, t in rows), key=repr)
    assert {r.form for r in restored} == {"plain", "psm", "spm"}
    assert sorted(r.restored for r in restored) == sorted(t or "" for _, t in rows)
    for r in restored:
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.digest == hashlib.sha256(r.restored.encode()).hexdigest()


def test_units_across_steps(monkeypatch):
    monkeypatch.setattr(fill_middle, "STEP", 5)
    text = "abcdefgh é1 longword日 x".encode()
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text.decode())
    assert fill_middle.count_units(text) == len(units)
    for k in range(len(units) + 1):
        assert fill_middle.unit_offset(text, k) == len("".join(units[:k]).encode())


def test_no_documents(no_docs):
    made = fill_middle.fill_in_middle(no_docs)
    assert made.withColumn("back", fill_middle.restored_column(F.col("output"), F.col("form"))).count() == 0
