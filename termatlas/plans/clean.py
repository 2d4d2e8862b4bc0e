"""Jobs that audit, clean and publish a raw extract."""

from pyspark.sql import DataFrame

from termatlas.operators import audits, cleaning
from termatlas.operators.boundaries import (
    best_boundary_match,
    poor_match_counts,
    poor_region_matches,
)
from termatlas.operators.cleaning import AliasMode
from termatlas.operators.joins import lookup_join
from termatlas.plans.publishing import publish_all
from termatlas.schemas import CLEANED, OBSERVATIONS
from termatlas.scratch import materialize
from termatlas.session import run_concurrently
from termatlas.sources.csv_tables import read_written_csv, write_csv
from termatlas.sources.files import reads_from


def write_raw_audit_report(
    raw: DataFrame, countries: DataFrame, output_dir: str
) -> DataFrame:
    """Write the rows that fail each raw data quality check, and return a summary per check."""
    # Collect the invalid rows for all three detail reports in a single scan.
    invalid_rows = materialize(audits.filter_invalid_rows(raw, countries))
    reports = {
        "summary": audits.audit_summary(raw, countries),
        "country_values": audits.distinct_values(raw),
        "invalid_dates": audits.invalid_dates(invalid_rows),
        "country_code_mismatches": audits.country_code_mismatches(
            invalid_rows, countries
        ),
        "region_code_mismatches": audits.region_code_mismatches(invalid_rows),
    }
    return publish_all(reports, f"{output_dir}/raw_audits")["summary"]


def clean_and_export(
    observations: DataFrame,
    aliases: DataFrame,
    countries: DataFrame,
    boundaries: DataFrame,
    output_dir: str,
    mode: AliasMode = AliasMode.LITERAL,
) -> DataFrame:
    """Clean the observations, overwrite the CSV under `cleaned_csv` and read it back.

    Writes four audit reports to `cleaning_audits`. Findings do not modify rows or fail the job.
    """
    spark = observations.sparkSession
    csv_path = f"{output_dir}/cleaned_csv"
    if reads_from(observations, csv_path):
        # The input is this job's own output, so materialize it before overwriting the files.
        observations = materialize(observations)
    raw = observations.select(*OBSERVATIONS.names)
    region_keys = ["country_name", "region_name"]
    region_stats = materialize(
        cleaning.normalize_region_names(
            audits.quality_counts_by_region(raw), aliases, mode
        )
    )
    region_names = region_stats.select(
        *region_keys, "region_name_cleaned", "region_name_final"
    )
    cleaned = lookup_join(
        cleaning.coerce_dates(raw), region_names, region_keys, null_safe=True
    )
    matches = best_boundary_match(region_names, boundaries)
    country_codes = observations.select(*audits.COUNTRY_COLUMNS)
    reports = {
        "poor_match_counts": poor_match_counts(poor_region_matches(matches)),
        "null_profile": audits.cleaned_null_profile(region_stats),
        "date_validity": audits.aggregate_date_validity(region_stats),
        "country_code_mismatches": audits.country_code_mismatches(
            country_codes, countries
        ),
    }
    run_concurrently(
        spark,
        lambda: publish_all(reports, f"{output_dir}/cleaning_audits"),
        lambda: write_csv(cleaned, csv_path),
    )
    return read_written_csv(spark, csv_path, CLEANED)
