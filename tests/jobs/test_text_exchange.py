"""Tests for CSV and JSON Lines round trips and malformed file handling."""

import json
import random
from pathlib import Path

import pytest

from careframe.cli import main
from careframe.plans.providers import exchange
from careframe.plans.providers.exchange import DeliveryError, payer_roster_exchange_run
from careframe.plans.text_import import text_extract_import
from careframe.sources.extracts import read_extract
from careframe.sources.text_tables import read_text, write_text
from tests.support import to_multiset, day, records

parametrize_formats = pytest.mark.parametrize("text_format", ["csv", "json"])

# Synthetic, deliberately malformed lines, mapped to their expected quarantine reason.
MALFORMED_LINES = {
    "csv": {
        "one,payer_a,2024-04-01,a": "unreadable",
        "2,payer_a,April,a": "unreadable",
        "3,payer_a": "unreadable",
        "4,payer_a,2024-04-01,a,b": "unreadable",
    },
    "json": {
        '{"line_id": "one"}': "unreadable",
        '{"line_id": 2, "payer": "pay': "unreadable",
        "no JSON at all": "unreadable",
    },
}


@parametrize_formats
def test_edge_case_strings_round_trip(spark, tmp_path, text_format):
    fragments = [*",\"'\\\n\r\t #a\x00\ufeff\u2028é😀", "\r\n", '""', "null", "\\N"]
    rng = random.Random(0)
    texts = [None, "", "long, " * 20_000, *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(3000)]
    rows = list(zip(texts, reversed(texts)))
    schema = "first string, last string"
    write_text(
        spark.createDataFrame(rows, schema), str(tmp_path / "files"), text_format
    )
    result = read_text(spark, tmp_path / "files", text_format, schema)
    assert to_multiset(result.loaded) == to_multiset(rows) and result.rejected.isEmpty()


@parametrize_formats
@pytest.mark.parametrize("extract", ["source_events", "discharge_abstracts"])
def test_all_column_types_round_trip(spark, odd_source, tmp_path, text_format, extract):
    extract_df = read_extract(spark, odd_source, extract)
    write_text(extract_df, str(tmp_path / "files"), text_format)
    options = [
        "--extract",
        extract,
        "--text-format",
        text_format,
        "--output",
        str(tmp_path),
    ]
    assert (
        main(["text_extract_import", "--input", str(tmp_path / "files"), *options]) == 0
    )
    assert to_multiset(read_extract(spark, tmp_path, extract)) == to_multiset(
        extract_df
    )


@parametrize_formats
def test_every_eligibility_line_is_loaded_or_quarantined(
    spark, sample_source, tmp_path, text_format
):
    eligibility_df = read_extract(spark, sample_source, "eligibility_files")
    input_dir = tmp_path / "files"
    write_text(eligibility_df, str(input_dir), text_format)
    malformed_lines = MALFORMED_LINES[text_format]
    leading_lines = (
        [",".join(eligibility_df.columns), ",b,,"]
        if text_format == "csv"
        else ['{"payer":"b"}']
    )
    (input_dir / "damaged").write_text("\n".join([*leading_lines, *malformed_lines]))

    loaded_df = text_extract_import(spark, input_dir, tmp_path, text_format=text_format)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_eligibility_files"))
    assert to_multiset(loaded_df) == to_multiset(eligibility_df)
    expected = [*malformed_lines.items(), ('{"payer":"b"}', "incomplete")]
    assert to_multiset(quarantined_df["raw_text", "reason"]) == to_multiset(expected)
    assert {Path(row.file_name).name for row in quarantined_df.collect()} == {"damaged"}


def test_csv_import_accepts_crlf_and_rejects_reordered_columns(spark, tmp_path):
    def import_csv(content):
        (tmp_path / "providers.csv").write_bytes(content)
        options = {"extract": "claims_providers", "windows_line_ends": True}
        return to_multiset(
            text_extract_import(spark, tmp_path / "providers.csv", **options)
        )

    assert import_csv(
        b'npi,provider_name\r\n1,"Quill, Ada"\r\n2,Bo\r\n'
    ) == to_multiset([("1", "Quill, Ada"), ("2", "Bo")])
    with pytest.raises(Exception, match="header"):
        import_csv(b"provider_name,npi\r\nBo,2\r\n")


@pytest.fixture
def small_source(source_of):
    rosters = [
        ("a", "1", day(1), day(9)),
        ("b", "1", day(1), None),
        ("a", "2", day(1), None),
    ]
    return source_of(
        payer_rosters=records("payer npi effective_date term_date", *rosters),
        reference_providers=records(
            "npi status provider_name", ("1", "ACTIVE", ' Bo "B", Jr\n')
        ),
    )


def test_delivery_is_partitioned_by_payer_and_overwrites_only_its_run_date(
    spark, small_source, source_of, tmp_path, monkeypatch
):
    def run_exchange(source, run_day):
        delivered_df = payer_roster_exchange_run(
            spark, source, tmp_path, run_date=day(run_day)
        )
        return sorted(row.action for row in delivered_df.collect())

    def read_manifest_counts(run_day):
        files = tmp_path.glob(
            f"run_date={day(run_day)}/roster_exchange/manifest/*.json"
        )
        entries = (
            json.loads(line) for file in files for line in file.read_text().splitlines()
        )
        return {entry["payer"]: entry["record_count"] for entry in entries}

    assert run_exchange(small_source, 9) == ["review"]
    assert run_exchange(small_source, 10) == ["add", "review"]
    (file,) = tmp_path.glob(f"run_date={day(10)}/roster_exchange/csv/recipient=a/*.csv")
    assert file.read_text().startswith(
        "payer,npi,action,provider_name,claim_count,billed_amount\n"
    )

    def write_with_truncated_csv(df, path, text_format, parts=()):
        write_text(
            df.limit(1) if text_format == "csv" else df, path, text_format, parts
        )

    with monkeypatch.context() as patch, pytest.raises(
        DeliveryError, match="between the formats"
    ):
        patch.setattr(exchange, "write_text", write_with_truncated_csv)
        run_exchange(small_source, 10)
    assert read_manifest_counts(10) == {"a": 2, "b": 0}
    assert run_exchange(source_of(), 10) == []
    assert (read_manifest_counts(9), read_manifest_counts(10)) == ({"a": 1, "b": 0}, {})


def test_corrupt_delivery_is_rejected_and_raw_text_quarantined(
    spark, small_source, tmp_path
):
    payer_roster_exchange_run(spark, small_source, tmp_path, run_date=day(10))
    delivery_dir = tmp_path / f"run_date={day(10)}" / exchange.DELIVERY_FOLDER
    (delivery_dir / "json" / "recipient=a" / "cut.json").write_text(
        '{"payer": "a", "np'
    )
    (delivery_dir / "manifest" / "more.json").write_text(
        '{"payer": "c", "record_count": 1}'
    )
    with pytest.raises(
        DeliveryError, match="1 records are unreadable; 1 totals differ"
    ):
        exchange.roster_delivery_check(spark, delivery_dir, tmp_path / "checked")
    quarantined_df = spark.read.parquet(
        str(tmp_path / "checked" / exchange.QUARANTINE_TABLE)
    )
    assert [row.raw_text for row in quarantined_df.collect()] == ['{"payer": "a", "np']
