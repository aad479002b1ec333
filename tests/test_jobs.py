"""Batch jobs write what the catalog queries return."""

from __future__ import annotations

import os
import tempfile

import pytest

from faxsift.__main__ import main
from faxsift.plans import catalog, jobs


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_job_writes_report_and_summary(spark, tiny):
    out = tempfile.mkdtemp(prefix="jobs-", dir="/tmp")
    roster, fetches = os.path.join(tiny, "site_roster.parquet"), os.path.join(tiny, "crawl_fetches.parquet")
    report = jobs.report_job(spark, roster, fetches, f"{out}/report", f"{out}/summary")
    assert _set(report) == _set(catalog.site_fax_report(spark, tiny))
    assert _set(spark.read.parquet(f"{out}/summary")) == _set(catalog.run_summary(spark, tiny))


def test_missing_website_column_names_the_columns(spark, tiny):
    with pytest.raises(ValueError, match="org_name"):
        jobs.read_roster(spark, os.path.join(tiny, "site_roster.parquet"), "WEBSITE")


def test_command_line_jobs(spark, tiny):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    roster, fetches = os.path.join(tiny, "site_roster.parquet"), os.path.join(tiny, "crawl_fetches.parquet")
    main(["validate-roster", "--roster", roster, "--usable-out", f"{out}/ok", "--quarantine-out", f"{out}/bad"])
    checked = catalog.roster_validation(spark, tiny)
    assert spark.read.parquet(f"{out}/ok").count() == checked.filter("usable").count()
    assert spark.read.parquet(f"{out}/bad").count() == checked.filter("NOT usable").count()
    main(["gaps", "--roster", roster, "--fetches", fetches, "--out", f"{out}/gaps"])
    assert _set(spark.read.parquet(f"{out}/gaps")) == _set(catalog.snapshot_gaps(spark, tiny))
    main(["snapshot", "--fetches", fetches, "--out", f"{out}/snap"])
    assert spark.read.parquet(f"{out}/snap").count() == catalog.fetch_snapshot(spark, tiny).count()


def test_read_roster_from_csv_numbers_rows_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="roster-csv-", dir="/tmp")
    path = os.path.join(folder, "list.csv")
    # Made-up roster lines for the test.
    with open(path, "w", encoding="utf-8") as f:
        f.write("WEBSITE,ORG\nhttp://a.example,A\n\n b.example ,B\n,C\n")
    rows = [tuple(r) for r in jobs.read_roster(spark, path, "WEBSITE").orderBy("roster_id").collect()]
    assert rows == [(1, "http://a.example", ""), (2, " b.example ", ""), (3, None, "")]


def test_file_report_reads_each_file_by_its_own_header(spark, tiny, tmp_path):
    """Made-up roster files: the second names its columns in another order, the third lacks the website."""
    (tmp_path / "a.csv").write_text('WEBSITE,ORG\n"","No ""site"""\nhttp://nowhere.example,A\n')
    (tmp_path / "b.csv").write_text("ORG,WEBSITE\nB,http://nowhere.example\n")
    fetches, out = os.path.join(tiny, "crawl_fetches.parquet"), tmp_path / "out"
    main(["file-report", "--roster", f"{tmp_path}/*.csv", "--fetches", fetches, "--out", str(out)])
    lines = [r for f in sorted((out / "report").glob("part*")) for r in f.read_text().splitlines() if not r.startswith("website,")]
    assert [r.split(",")[0] for r in lines] == ["", "http://nowhere.example", "http://nowhere.example"]
    assert _set(spark.read.parquet(f"{out}/totals")) == _set(spark.read.parquet(f"{out}/progress").drop("checkpoint")) == [(3, 0, 3, 3)]
    (tmp_path / "c.csv").write_text("NAME,TOWN\nC,X\n")
    with pytest.raises(ValueError, match="NAME.*TOWN"):
        jobs.file_report_job(spark, f"{tmp_path}/*.csv", fetches, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
