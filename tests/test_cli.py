"""Tests for running jobs from the command line."""

import json
from dataclasses import asdict

import pytest

from chalkline.cli import discover_jobs, main
from chalkline.plans.reports import school_usage_report
from chalkline.sources.database import Database
from tests.support.compare import to_multiset
from tests.support.edge import DAY, NEXT_DAY_START_MS


def test_every_job_prints_help(capsys):
    assert {
        "school_usage_report",
        "nightly_rollup",
        "stream_class_progress",
    } <= discover_jobs().keys()
    for job_name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([job_name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_writes_report_from_day_store(spark, edge, tmp_path):
    day_store_path = tmp_path / "days"
    output_path = tmp_path / "report"
    main(f"answers_by_day_store --source {edge} --target {day_store_path}".split())
    main(
        f"school_usage_report --source {edge} --day-store {day_store_path} --start {DAY} --end {DAY}"
        f" --province north --output {output_path}".split()
    )

    expected_df = school_usage_report(spark, edge, DAY, DAY, province="north")
    assert to_multiset(spark.read.parquet(str(output_path))) == to_multiset(expected_df)


def test_parses_list_options_and_prints_rows(spark, edge, capsys):
    main(f"school_registrations --source {edge} --schools 3 4".split())
    assert capsys.readouterr().out.splitlines()[3:5] == [
        "|3        |1            |",
        "+---------+-------------+",
    ]


def test_loads_database_config_from_file(spark, edge, tmp_path):
    config_path = tmp_path / "database.json"
    output_path = tmp_path / "rows"
    config_path.write_text(json.dumps(asdict(Database.embedded(spark))))

    main(
        f"nightly_rollup_to_database --source {edge} --database {config_path} --run-ms {NEXT_DAY_START_MS}"
        f" --output {output_path}".split()
    )

    assert spark.read.parquet(str(output_path)).count() == 6
