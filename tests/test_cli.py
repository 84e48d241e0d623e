from datetime import timedelta

import pytest

from tests.compare import assert_rows
from wardset.cli import JOBS, main
from wardset.clinical.database import Database
from wardset.clinical.extract import CohortExtract
from wardset.clinical.tasks import EventOnsetTask
from wardset.sources.saved import SavedTable


def test_options_are_passed_to_build(spark, hospital, tmp_path, capsys):
    options = [
        "--tables",
        "patients",
        "--patients-limit",
        "3",
        "--drop",
        "patients.race",
    ]
    main(
        ["build_database", "--source", hospital, "--output", str(tmp_path), *options],
        spark,
    )
    patients_df = Database.load(spark, str(tmp_path))["patients"]
    assert patients_df.count() == 3 and "race" not in patients_df.columns
    assert "patients" in capsys.readouterr().out


def test_report_is_saved_to_output_path(spark, hospital, tmp_path):
    main(["cohort_attrition", "--source", hospital, "--output", str(tmp_path)], spark)
    assert SavedTable(spark, str(tmp_path)).read().count() == 8


def test_options_override_task_defaults(spark, hospital, tmp_path):
    options = ["--labels", "Scan", "Line 1", "--horizon", "6", "--target", "soon"]
    main(
        ["ventilation_task", "--source", hospital, "--output", str(tmp_path), *options],
        spark,
    )
    task = EventOnsetTask(
        target="soon", horizon=timedelta(hours=6), labels=("Scan", "Line 1")
    )
    saved_df = SavedTable(spark, str(tmp_path)).read()
    assert saved_df.columns[-1] == "soon"
    assert_rows(saved_df, task.table(CohortExtract(spark, hospital)).collect())


def test_parameterized_query_binds_parameters(spark, hospital, capsys):
    query = "SELECT 1000 + count(*) FROM {d_items} WHERE label = :label"
    options = ["--text", query, "--parameters", '{"label": "Scan"}']
    main(["parameterized_query", "--source", hospital, *options], spark)
    assert "1002" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    "arguments", [["select_cohort"], ["scan_sources", "--source=x", "--min-age=3"]]
)
def test_rejects_missing_and_unsupported_options(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
