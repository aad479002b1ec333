"""The response archive keeps each body once and gives every fetch back."""

from __future__ import annotations

from faxsift.operators import archive

SCHEMA = "fetch_id bigint, url string, html string, note string"


def test_bodies_are_kept_once_over_several_additions(spark, tmp_path):
    root = str(tmp_path / "archive")
    first = [(1, "http://a.example", "<p>A</p>", None), (2, "http://a.example/", "<p>A</p>", "x"),
             (2, "http://a.example/", "<p>A</p>", "x"), (3, "http://b.example", None, "no body"), (4, "http://b.example", "", None)]
    later = [(4, "http://b.example", "", None), (5, "http://b.example", "<p>A</p>", None), (6, "http://b.example", "<p>a</p>", None)]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    archive.add_fetches(frame(first), root)
    assert not archive.lost_fetches(frame(first), root).collect()
    assert {r.fetch_id for r in archive.lost_fetches(frame(later), root).collect()} == {5, 6}
    for _ in range(2):  # adding the same fetches again changes nothing
        archive.add_fetches(frame(later), root)
        back = archive.rebuild_fetches(spark, root).select("fetch_id", "url", "html", "note").collect()
        assert sorted(map(tuple, back), key=lambda r: r[0]) == sorted({r[0]: r for r in first + later}.values())
        assert sorted(map(tuple, archive.archived_bodies(spark, root).collect())) == [(1, 3, 2, 8), (4, 1, 1, 0), (6, 1, 1, 8)]
        assert spark.read.parquet(f"{root}/bodies/*").count() == 3


def test_an_empty_addition_and_an_altered_fetch(spark, tmp_path):
    root = str(tmp_path / "archive")
    archive.add_fetches(spark.createDataFrame([], SCHEMA), root)
    assert archive.archived_bodies(spark, root).count() == 0
    archive.add_fetches(spark.createDataFrame([(1, "u", "x", None)], SCHEMA), root)
    altered = spark.createDataFrame([(1, "u", None, "x")], SCHEMA)
    assert [r.fetch_id for r in archive.lost_fetches(altered, root).collect()] == [1]
