"""The command line runs jobs and layers on a given session."""

from __future__ import annotations

import os

from roadtally.__main__ import job_names, main
from roadtally.plans import jobs
from roadtally.session import read_lines


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "severity_by_weather" in names and "run_all_layers" in names
    assert all(not n.startswith("_") for n in names)


def test_job_writes_its_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "ranking")
    assert main(["job", "department_ranking", "--data", sf0001, "--out", out], spark=spark) == 0
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert written == {tuple(r) for r in jobs.department_ranking(spark, sf0001).collect()}


def test_layers_from_lines(spark, sf0001, scratch):
    silver, gold = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    assert main(["layers", "--data", sf0001, "--silver", silver, "--gold", gold, "--from-lines"], spark=spark) == 0
    assert sorted(os.listdir(gold)) == sorted([
        "accidents_by_department_road", "accidents_mortels", "casualties_by_department_month",
        "classement_departements", "gravite_meteo",
    ])


def test_ingest_once(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    read_lines(spark, sf0001).repartitionByRange(2, "line_id").write.parquet(landing)
    args = ["ingest", "--landing", landing, "--bronze", os.path.join(scratch, "bronze"),
            "--silver", os.path.join(scratch, "silver"), "--checkpoint", os.path.join(scratch, "ckpt")]
    assert main(args, spark=spark) == 0
    typed = {r["table_name"]: r["rows"] for r in jobs.typed_ingest(spark, sf0001).collect()}
    for name, rows in typed.items():
        assert spark.read.parquet(os.path.join(scratch, "bronze", name)).count() == rows
