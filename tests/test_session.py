"""Intermediate tables go to the session's shared folder and never overwrite."""

from __future__ import annotations

import os
import subprocess
import sys

import pyspark

from faxsift.session import shared_dir, stage_table, temporary_stages


def test_stage_table_writes_a_new_folder_under_the_checkpoint_dir(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    df = spark.range(10)
    a, b = stage_table(df, "numbers"), stage_table(df, "numbers")
    paths = {a.inputFiles()[0].rsplit("/", 2)[0], b.inputFiles()[0].rsplit("/", 2)[0]}
    assert len(paths) == 2
    assert all(root.replace("file:", "") in p.replace("file:", "") for p in paths)
    assert sorted(r.id for r in a.collect()) == list(range(10))


def test_submitted_settings_survive(tmp_path):
    program = tmp_path / "show.py"
    program.write_text(
        "from faxsift.session import build_session\n"
        "s = build_session()\n"
        "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'), s.conf.get('spark.sql.session.timeZone'))\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    submit = os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit")
    done = subprocess.run(
        [submit, "--master", "local[2]", "--conf", "spark.sql.shuffle.partitions=2000", "--conf", "spark.ui.enabled=false", str(program)],
        env=os.environ | {"PYTHONPATH": root, "PYSPARK_PYTHON": sys.executable}, capture_output=True, text=True, timeout=120)
    assert "GOT local[2] 2000 UTC" in done.stdout, done.stderr[-2000:]


def test_stages_of_a_finished_job_are_removed(spark):
    outside = stage_table(spark.range(3), "outside")
    with temporary_stages(spark):
        inside = stage_table(spark.range(5), "inside")
        assert inside.count() == 5
        folder = inside.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
        assert os.path.exists(folder)
    assert not os.path.exists(folder)
    assert outside.count() == 3


def test_workers_get_the_package(tmp_path):
    """From another folder, only the program itself knows where the package is."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    program = tmp_path / "find.py"
    program.write_text(
        f"import sys; sys.path.insert(0, {root!r})\n"
        "from faxsift.session import build_session\n"
        "from faxsift.functions.text import phone_matches\n"
        "s = build_session('local[1]')\n"
        "df = s.createDataFrame([('Fax 360-555-0100',)], 'text string')\n"
        "print('GOT', df.select(phone_matches(df.text).digits.alias('d')).first().d)\n"
    )
    clean = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "PYSPARK_GATEWAY_PORT")}
    done = subprocess.run([sys.executable, str(program)], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=180)
    assert "GOT ['3605550100']" in done.stdout, done.stderr[-2000:]
