"""Data quality audits for observations. They report findings without modifying the data."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from termatlas.functions.dates import parse_date
from termatlas.operators.cleaning import clean_trends
from termatlas.operators.filters import all_not_null
from termatlas.operators.joins import reference_join
from termatlas.operators.ordering import add_group_row_numbers
from termatlas.schemas import DATE_COLUMNS, OBSERVATIONS

COUNTRY_COLUMNS = ("country_name", "country_code")


def row_count(df: DataFrame) -> DataFrame:
    """Return the `row_count` of `df`, including duplicates."""
    return df.agg(F.count("*").alias("row_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """Count the `missing` (null or NaN) values in each column, along with `total_rows`."""
    counts = {(field.name,): count_if(_is_missing(field)) for field in df.schema}
    return _aggregate_counts(df, ["column_name"], counts, "missing", F.count("*"))


def cleaning_null_profile(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the null profile for each `stage` (raw and cleaned) in a single pass."""
    cleaned_with_raw = clean_trends(raw.withColumn("raw", struct("*")), aliases)
    counts = {
        ("raw", field.name): count_if(_is_missing(field, "raw."))
        for field in raw.schema
    }
    for field in cleaned_with_raw.drop("raw").schema:
        counts["cleaned", field.name] = count_if(_is_missing(field))
    return _aggregate_counts(
        cleaned_with_raw, ["stage", "column_name"], counts, "missing", F.count("*")
    )


def date_validity(raw: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Report whether each date column is fully valid, with its invalid and null counts."""
    counts = {c: (count_if(_is_invalid_date(c)), count_if(isnull(c))) for c in columns}
    return _summarize_date_validity(raw, counts)


def quality_counts_by_region(raw: DataFrame) -> DataFrame:
    """Compute `row_count` and the `missing` and `invalid` counts per (country_name, region_name).

    This lets the name map, `cleaned_null_profile` and `aggregate_date_validity` share one scan.
    """
    missing = (count_if(_is_missing(field)).alias(field.name) for field in raw.schema)
    invalid = (
        count_if(_is_invalid_date(column)).alias(column) for column in DATE_COLUMNS
    )
    return raw.groupBy("country_name", "region_name").agg(
        F.count("*").alias("row_count"),
        struct(*missing).alias("missing"),
        struct(*invalid).alias("invalid"),
    )


def cleaned_null_profile(region_counts: DataFrame) -> DataFrame:
    """Derive the cleaned `null_profile` from `quality_counts_by_region` with resolved region names."""
    counts = {(name,): _sum_or_zero(f"missing.{name}") for name in OBSERVATIONS.names}
    counts |= {(name,): _sum_or_zero(f"invalid.{name}") for name in DATE_COLUMNS}
    for name in ("region_name_cleaned", "region_name_final"):
        counts[name,] = _sum_or_zero(when(isnull(name), col("row_count")))
    return _aggregate_counts(
        region_counts, ["column_name"], counts, "missing", _sum_or_zero("row_count")
    )


def aggregate_date_validity(region_counts: DataFrame) -> DataFrame:
    """Roll up the output of `quality_counts_by_region` into a `date_validity` report."""
    counts = {
        c: (_sum_or_zero(f"invalid.{c}"), _sum_or_zero(f"missing.{c}"))
        for c in DATE_COLUMNS
    }
    return _summarize_date_validity(region_counts, counts)


def invalid_dates(raw: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Return each row once per null or unparseable date, adding `column_name` and `raw_value`."""
    errors = [
        when(
            _is_invalid_date(c),
            struct(lit(c).alias("column_name"), raw[c].alias("raw_value")),
        )
        for c in columns
    ]
    invalid_rows = raw.select("*", explode(array(*errors)).alias("fault")).filter(
        all_not_null("fault")
    )
    return invalid_rows.select(*raw.columns, "fault.*")


def locate_invalid_dates(records: DataFrame, gapless: bool = False) -> DataFrame:
    """Return the source file, zero-based record `position` and raw value of each invalid date.

    Set `gapless` to skip the sort if `line_order` numbers each file's records consecutively from 1.
    """
    dates = records.select("file_name", "line_order", *DATE_COLUMNS)
    if gapless:
        numbered = dates.withColumn("position", col("line_order").cast("long") - 1)
    else:
        numbered = add_group_row_numbers(
            dates, "position", by=["file_name"], order=["line_order"], start=0
        )
    return invalid_dates(numbered).select(
        "file_name", "position", "column_name", "raw_value"
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str] = COUNTRY_COLUMNS
) -> DataFrame:
    """Return the `row_count` for each distinct `value` in each column, including null."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def country_code_mismatches(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Return rows whose code differs from `country_code_ref`, the reference code for their country.

    Unverifiable codes count as mismatches, including null codes and unknown country names.
    """
    return _with_reference_code(df, countries).filter(_is_country_mismatch())


def region_code_mismatches(df: DataFrame) -> DataFrame:
    """Return rows where the region code doesn't start with the country code, or either is null."""
    return df.filter(_is_region_mismatch())


def filter_invalid_rows(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Return rows that have an invalid date or fail the country or region code check."""
    error_conditions = [
        *map(_is_invalid_date, DATE_COLUMNS),
        _is_country_mismatch(),
        _is_region_mismatch(),
    ]
    return (
        _with_reference_code(raw, countries)
        .filter(reduce(or_, error_conditions))
        .select(*raw.columns)
    )


def audit_summary(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Count the `findings` per raw data check and column in a single pass."""
    checks = {("missing", field.name): _is_missing(field) for field in raw.schema}
    checks |= {
        ("invalid_date", column): _is_invalid_date(column) for column in DATE_COLUMNS
    }
    checks["country_mismatch", "country_code"] = _is_country_mismatch()
    checks["region_mismatch", "region_code"] = _is_region_mismatch()

    # Pre-aggregate by country so the two distinct counts run over only a few rows.
    failure_counts = [
        count_if(failed).alias("_".join(check)) for check, failed in checks.items()
    ]
    per_country = (
        _with_reference_code(raw, countries)
        .groupBy(*COUNTRY_COLUMNS)
        .agg(F.count("*").alias("rows"), *failure_counts)
    )
    findings = {check: _sum_or_zero("_".join(check)) for check in checks}
    for column in COUNTRY_COLUMNS:
        # Wrap the column in a struct so null counts as a distinct value.
        findings["distinct_values", column] = count_distinct(struct(column))
    return _aggregate_counts(
        per_country,
        ["check_name", "column_name"],
        findings,
        "findings",
        _sum_or_zero("rows"),
    )


def error_counts_by_refresh_date(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Count rows and errors per refresh date. Unparseable dates are grouped under null."""
    return (
        _with_reference_code(raw, countries)
        .groupBy(parse_date(col("refresh_date")).alias("refresh_date"))
        .agg(
            F.count("*").alias("row_count"),
            count_if(_is_invalid_date("week")).alias("invalid_weeks"),
            count_if(isnull("translate")).alias("missing_translations"),
            count_if(_is_country_mismatch()).alias("country_mismatches"),
            count_if(_is_region_mismatch()).alias("region_mismatches"),
        )
    )


def translation_audit(observations: DataFrame) -> DataFrame:
    """Return terms whose translations are missing, inconsistent or a copy of a non-ASCII term."""
    pair_counts = (
        observations.filter(all_not_null("term")).groupBy("term", "translate").count()
    )
    has_translation = coalesce(col("translate") != "", lit(False))
    is_untranslated = (col("translate") == col("term")) & col("term").rlike(
        r"[^\x00-\x7f]"
    )
    most_frequent_first = struct(-col("count"), "translate")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        pair_counts.groupBy("term")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(~has_translation).alias("missing_rows"),
            count_if(has_translation).alias("translations"),
            F.min(when(has_translation, most_frequent_first))["translate"].alias(
                "usual_translation"
            ),
            count_rows_where(is_untranslated).alias("untranslated_rows"),
        )
        .filter("missing_rows > 0 OR translations > 1 OR untranslated_rows > 0")
    )


def _aggregate_counts(
    df: DataFrame,
    label_columns: Sequence[str],
    counts: Mapping[tuple[str, ...], Column],
    count_column: str,
    total: Column,
) -> DataFrame:
    """Evaluate all `counts` in one aggregation and return one labelled row for each."""
    entries = [
        struct(
            *(lit(value).alias(label) for value, label in zip(key, label_columns)),
            count.alias(count_column),
        )
        for key, count in counts.items()
    ]
    wide = df.agg(array(*entries).alias("entries"), total.alias("total_rows"))
    return wide.select(inline("entries"), "total_rows")


def _summarize_date_validity(
    df: DataFrame, counts: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    summaries = [
        struct(
            lit(column).alias("column_name"),
            (invalid == 0).alias("valid"),
            invalid.alias("invalid_count"),
            missing.alias("missing_count"),
        )
        for column, (invalid, missing) in counts.items()
    ]
    return df.agg(array(*summaries).alias("verdicts")).select(inline("verdicts"))


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _is_missing(field: StructField, prefix: str = "") -> Column:
    value = col(prefix + field.name)
    return (
        value.isNull() | isnan(value)
        if field.dataType == DoubleType()
        else value.isNull()
    )


def _is_invalid_date(column: str) -> Column:
    return parse_date(col(column)).isNull()


def _with_reference_code(df: DataFrame, countries: DataFrame) -> DataFrame:
    reference_codes = countries.select(
        "country_name", col("country_code").alias("country_code_ref")
    )
    return reference_join(df, reference_codes, ["country_name"])


def _is_country_mismatch() -> Column:
    return coalesce(col("country_code") != col("country_code_ref"), lit(True))


def _is_region_mismatch() -> Column:
    return coalesce(substring("region_code", 1, 2) != col("country_code"), lit(True))
