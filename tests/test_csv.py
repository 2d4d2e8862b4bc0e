"""Tests for CSV ingestion and export."""

import csv
import datetime
import itertools
import logging

import pytest

from termatlas import schemas
from termatlas.operators.audits import locate_invalid_dates
from termatlas.plans import clean, extract
from termatlas.queries import ingestion, quality, streams
from termatlas.queries.cleaning import CLEAN_TRENDS_SQL
from termatlas.queries.maps import poor_match_counts
from termatlas.queries.shared import get_boundaries
from termatlas.sources import csv_tables, extracts
from termatlas.sources.inputs import Inputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    make_observation,
    sql,
    write_tables,
)


@pytest.fixture
def csv_folder(awkward_data, tmp_path):
    folder = tmp_path / "delivered"
    folder.mkdir()
    for file in sql(awkward_data, "FROM csv_files"):
        (folder / file["file_name"]).write_bytes(file["content"].encode())
    return str(folder)


def find_invalid_dates(folder):
    return [
        (file_name, row_index, column, row[column])
        for file_name, rows in brute_force.group_rows(
            brute_force.read_csv_records(folder), "file_name"
        ).items()
        for row_index, row in enumerate(rows)
        for column in schemas.DATE_COLUMNS
        if not brute_force.parse_date(row[column])
    ]


def test_extract_matches_python_csv_module(spark, data):
    assert_same_rows(
        ingestion.extract_csv(spark, data), brute_force.read_csv_records(data)
    )


def test_locates_invalid_dates(spark, data):
    assert_same_rows(quality.invalid_dates(spark, data), find_invalid_dates(data))


def test_streamed_files_are_extracted_and_cleaned(spark, data, tmp_path):
    raw_rows = brute_force.read_csv_records(data)
    result_df = streams.stream_csv_ingest(spark, data)
    expected_file_terms = [(row["file_name"], row["term"]) for row in raw_rows]
    assert_same_rows(result_df.select("file_name", "term"), expected_file_terms)
    reference_folder = write_tables(
        tmp_path,
        {"observations": raw_rows, "region_aliases": sql(data, "FROM region_aliases")},
    )
    assert_same_rows(
        result_df.drop("file_name"), sql(reference_folder, CLEAN_TRENDS_SQL)
    )


def test_extract_handles_files_split_across_partitions(
    spark, awkward_data, csv_folder, tmp_path, settings, caplog
):
    settings({"spark.sql.files.maxPartitionBytes": "20000"})
    lines_df = extracts.read_csv_lines(spark, csv_folder)
    with caplog.at_level(logging.INFO, "termatlas"):
        result = extract.extract_csv(lines_df, str(tmp_path / "out"))

    expected = brute_force.read_csv_records(awkward_data)
    assert_same_rows(result.records, expected)
    assert result.quarantined.collect() == [("ragged.csv", "1,2,too,long,by,one,")]
    assert result.rows_read == len(expected)
    assert f"Read {len(expected)} rows" in caplog.text
    ordered_df = extracts.get_accepted_records(
        extracts.parse_lines(lines_df), keep_order=True
    )
    assert_same_rows(locate_invalid_dates(ordered_df), find_invalid_dates(awkward_data))


def test_null_tokens_are_configurable_and_bom_is_ignored(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "\ufeffcountry_code,term\nNA,\n", encoding="utf-8"
    )
    df = extracts.scan_trends_csv(spark, str(tmp_path / "one.csv"), null_tokens=[""])
    assert df.select("country_code", "term").collect() == [("NA", None)]


def test_cleaned_csv_round_trips_special_characters(spark, tmp_path):
    # Generate every sequence of up to three tokens that can break CSV parsing.
    special_tokens = ['"', ",", "\\", "\n", "\r", " ", "#", "\x00", "é", "NA"]
    texts = [
        "".join(tokens)
        for length in (1, 2, 3)
        for tokens in itertools.product(special_tokens, repeat=length)
    ]
    null_row = dict.fromkeys(schemas.CLEANED.names)
    first_middle_last_columns = ["country_name", "term", "region_name_final"]
    rows = [null_row | dict.fromkeys(first_middle_last_columns, text) for text in texts]
    rows += [null_row, null_row | {"week": datetime.date.min, "score": float("-inf")}]
    csv_tables.write_csv(create_df(spark, rows, schemas.CLEANED), str(tmp_path))
    assert_same_rows(
        csv_tables.read_written_csv(spark, str(tmp_path), schemas.CLEANED), rows
    )
    assert_same_rows(csv_tables.scan_cleaned_csv(spark, str(tmp_path)), rows)


def test_cleaned_csv_accepts_any_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("week,region_name_final\n2025-03-16,NA\n")
    (tmp_path / "b.csv").write_text("region_name_final,week\nNA,2025-03-16\n")
    df = csv_tables.scan_cleaned_csv(spark, str(tmp_path)).select(
        "region_name_final", "week"
    )
    assert df.collect() == [("NA", datetime.date(2025, 3, 16))] * 2


def test_score_and_rank_share_numeric_parsing_rules(spark, tmp_path):
    expected_by_text = {
        "1e99": (1e99, None),
        "1e100": (1e100, None),
        "1.5e+002": (150.0, 150),
        "1e1": (10.0, 10),
        "300e-2": (3.0, 3),
        "25e-1": (2.5, None),
        "3.00000000000000000001": (3.0, None),
        "-.0": (0.0, 0),
        "+7.": (7.0, 7),
        "2147483648": (2.0**31, None),
        **dict.fromkeys([".", "e5", "1e", " 1", "1d", "0x1", "Infinity"], (None, None)),
    }
    lines = ["term,score,rank", *(f"{text},{text},{text}" for text in expected_by_text)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    df = extracts.scan_trends_csv(spark, str(tmp_path)).select("term", "score", "rank")
    assert_same_rows(df, [(text, *values) for text, values in expected_by_text.items()])


def test_multi_line_mode_preserves_quoted_line_breaks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "16"})
    lines = ["term,translate", '"two\nlines",a', '5" disk,b', '"""\r\n\n,","c\nd"', ""]
    lines += ['"open,e', "f,g"]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    df = extracts.scan_trends_csv(spark, str(tmp_path), multi_line=True)
    expected = [("two\nlines", "a"), ('5" disk', "b"), ('"\r\n\n,', "c\nd")]
    expected += [('"open', "e"), ("f", "g")]
    assert_same_rows(df.select("term", "translate"), expected)


def test_rejected_records_raise_unless_quarantined(spark, csv_folder, tmp_path):
    with pytest.raises(ValueError, match="1 records"):
        extracts.scan_trends_csv(spark, csv_folder)
    extracts.scan_trends_csv(spark, csv_folder, quarantine=str(tmp_path / "rejected"))
    assert spark.read.parquet(str(tmp_path / "rejected")).first()[0] == "ragged.csv"


def test_term_groups_use_per_file_headers_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "a.csv").write_text(
        "translate,normalized_term\n" + "soccer,sport\n" * 500
    )
    (tmp_path / "b.csv").write_text("normalized_term,translate\nsport,soccer\n")
    assert_same_rows(
        csv_tables.scan_term_groups(spark, str(tmp_path)), [("soccer", "sport")] * 501
    )
    assert (
        extracts.read_csv_lines(spark, str(tmp_path))
        .filter("line_order.block > 0")
        .count()
        > 300
    )


def test_term_groups_resolve_columns_by_name_and_preserve_empty_strings(
    spark, tmp_path
):
    rows = [("", "NA"), (None, "null"), ('a "b",\nc', None)]
    reordered_df = create_df(spark, rows, schemas.TERM_GROUPS).select(
        "normalized_term", "translate"
    )
    csv_tables.write_csv(reordered_df, str(tmp_path))
    assert_same_rows(
        csv_tables.scan_term_groups(spark, str(tmp_path), multi_line=True), rows
    )


def test_write_csv_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_tables.write_csv(create_df(spark, [make_observation()]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_clean_and_export_writes_audits_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    inputs = Inputs(spark, awkward_data)
    output_path = str(tmp_path)
    lookups = (
        inputs["region_aliases"],
        inputs["country_reference"],
        get_boundaries(inputs),
    )
    first_run_rows = clean.clean_and_export(
        inputs["observations"], *lookups, output_path
    ).collect()

    def read_audit(name):
        return spark.read.parquet(f"{output_path}/cleaning_audits/{name}")

    assert_same_rows(
        read_audit("poor_match_counts"), poor_match_counts(spark, awkward_data)
    )
    for name, statement in {
        "null_profile": quality.missing_values_sql(CLEAN_TRENDS_SQL),
        "date_validity": quality.DATE_VALIDITY_SQL,
        "country_code_mismatches": quality.COUNTRY_CODE_MISMATCHES_SQL,
    }.items():
        assert_same_rows(read_audit(name), sql(awkward_data, statement))

    exported_df = csv_tables.scan_cleaned_csv(spark, f"{output_path}/cleaned_csv")
    assert_same_rows(
        clean.clean_and_export(exported_df, *lookups, output_path), first_run_rows
    )


def test_raw_audit_report_row_counts_match_summary(spark, awkward_data, tmp_path):
    inputs = Inputs(spark, awkward_data)
    raw_df = inputs["observations"]
    countries_df = inputs["country_reference"]
    summary_df = clean.write_raw_audit_report(raw_df, countries_df, str(tmp_path))
    finding_counts = dict(summary_df.groupBy("check_name").sum("findings").collect())
    for check, report in {
        "invalid_date": "invalid_dates",
        "distinct_values": "country_values",
        "country_mismatch": "country_code_mismatches",
        "region_mismatch": "region_code_mismatches",
    }.items():
        assert (
            spark.read.parquet(f"{tmp_path}/raw_audits/{report}").count()
            == finding_counts[check]
            > 0
        )


def test_write_study_subset_filters_by_week_and_rank_and_includes_header(
    spark, tmp_path
):
    rows = [
        make_observation(week=w, rank=r)
        for w in ("2024-1-7", "2024-01-14", "?")
        for r in (1, 7, 9)
    ]
    extract.study_subset(
        create_df(spark, rows), str(tmp_path), [datetime.date(2024, 1, 7)], 6, 8
    )
    files = (tmp_path / "study_subset").glob("*.csv")
    written_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["week"], row["rank"]) for row in written_rows] == [("2024-1-7", "7")]
