"""Dense positions, the report CSV round trip and roster CSV loading."""

from __future__ import annotations

import os
import tempfile

import pytest
from faxsift.plans.export import report_csv_export
from faxsift.plans.jobs import read_roster
from faxsift.sources.csv_files import load_roster_csv


def test_report_csv_round_trip_keeps_odd_strings(spark):
    # Made-up report rows for the test, with commas, quotes, spaces and a line break.
    rows = [
        (3, "http://a/", 'Title, "quoted"', "Not found", "", "Homepage error: X: y"),
        (1, "http://b/", "  spaced  ", "360-555-0100; 360-555-0101", "http://b/", ""),
        (2, "http://c/", "line\nbreak", "Not found", "", ""),
        (10, "", "", "Not found", "", "Empty URL"),
    ]
    report = spark.createDataFrame(
        rows, "roster_id bigint, website string, site_title string, fax_numbers string, found_on string, errors string"
    ).repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "out")
    back = report_csv_export(report, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    first = open(os.path.join(path, parts[0]), encoding="utf-8").readline().strip()
    assert first == "website,site_title,fax_numbers,found_on,errors"


def test_roster_csv_load(spark):
    folder = tempfile.mkdtemp(prefix="roster-", dir="/tmp")
    # Made-up roster lines for the test, including a blank line, a padded
    # cell, an empty cell and a quoted comma.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('ORG,WEBSITE\nOne,http://a.example\n\nTwo,"\thttp://b.example "\nThree,\nFour,"x,y"\nOne,http://a.example\n')
    got = [tuple(r) for r in load_roster_csv(spark, folder).orderBy("row_no").collect()]
    assert got == [
        (1, "http://a.example"), (2, "\thttp://b.example "), (3, None), (4, "x,y"), (5, "http://a.example"),
    ]
    with pytest.raises(ValueError, match="ORG"):
        load_roster_csv(spark, folder, column="website")


def test_report_export_round_trip_on_stored_tables(spark, odd):
    from faxsift.plans import catalog

    back = sorted(tuple(r) for r in catalog.report_csv_export(spark, odd).collect())
    assert back == sorted(tuple(r) for r in catalog.site_fax_report(spark, odd).collect())


def test_each_roster_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("WEBSITE,ORG\nhttp://a.example,A\n")
    (tmp_path / "b.csv").write_text("ORG,WEBSITE\nB,http://b.example\n")
    rows = load_roster_csv(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [tuple(r) for r in rows] == [(1, "http://a.example"), (2, "http://b.example")]
    (tmp_path / "c.csv").write_text("ORG,SITE\nC,http://c.example\n")
    with pytest.raises(ValueError, match="SITE"):
        load_roster_csv(spark, str(tmp_path))


def test_roster_ids_from_csv_are_numbers(spark, tmp_path):
    (tmp_path / "r.csv").write_text("roster_id,website\n10,http://a.example\n2,http://b.example\n")
    rows = read_roster(spark, str(tmp_path / "r.csv")).orderBy("roster_id").collect()
    assert [r["roster_id"] for r in rows] == [2, 10]
