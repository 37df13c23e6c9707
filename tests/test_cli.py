import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from careframe.catalog import JOBS
from careframe.cli import build_parser, main


def parse(line):
    return vars(
        build_parser().parse_args([*line.split(), "--input", "in", "--output", "out"])
    )


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_parses_options_to_job_parameter_types():
    assert parse("npi_orphaned --run-date 2025-03-01")["run_date"] == dt.date(
        2025, 3, 1
    )
    assert parse("readmissions --min-gap 1")["min_gap"] == 1
    assert parse("payer_reconciliation --payers x y")["payers"] == ["x", "y"]
    options = parse("cube_report --totals-last --label-by grouping")
    assert (options["totals_last"], options["label_by"]) == (True, "grouping")


def test_run_date_and_extract_location_overrides_are_optional():
    assert parse("npi_orphaned")["run_date"] is None
    locations = parse("npi_gaps --locate crm_providers=catalog:crm.providers")["locate"]
    assert locations == [("crm_providers", "catalog:crm.providers")]


@pytest.mark.parametrize(
    "line",
    [
        "npi_orphaned --run-date soon",
        "npi_gaps --locate no_such_extract=/data",
        "cube_report --label-by colour",
        "no_such_job",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse(line)


@pytest.mark.parametrize("name", ["period_offsets", "provider_directory"])
def test_writes_result_under_output_directory(spark, odd_source, tmp_path, name):
    assert main([name, "--input", odd_source, "--output", str(tmp_path)]) == 0
    assert (
        pq.read_table(tmp_path / name).num_rows == JOBS[name](spark, odd_source).count()
    )


def test_column_type_mismatch_fails_job_before_writing(
    spark, source_of, tmp_path, capsys
):
    source = source_of()
    pq.write_table(pa.table({"claim_id": ["1"]}), f"{source}/claims.parquet")
    assert (
        main(["match_coverage_report", "--input", source, "--output", str(tmp_path)])
        == 1
    )
    assert "claims: claim_id is string, expected bigint" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
