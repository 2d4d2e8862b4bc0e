"""Operators for cleaning and enriching observations. None of them drop rows."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, struct

from termatlas.functions import names
from termatlas.functions.dates import parse_date
from termatlas.operators.joins import skew_aware_join, lookup_join, reference_join
from termatlas.schemas import DATE_COLUMNS


class AliasMode(Enum):
    """How cleaned region names are matched against aliases, which contain no whitespace."""

    # Exact match: `Upland District` is cleaned to `Upland `, which does not match alias `Upland`.
    LITERAL = "literal"
    # Remove whitespace before the lookup, so that such names also match.
    COMPACT = "compact"


def coerce_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse date strings into dates. Invalid dates become null and their rows are kept."""
    return df.withColumns({column: parse_date(col(column)) for column in columns})


def strip_admin_words(
    df: DataFrame, words: Sequence[str] = names.ADMIN_WORDS
) -> DataFrame:
    """Add `region_name_cleaned`: the region name without administrative words."""
    cleaned_name = names.remove_admin_words(col("region_name"), words)
    return df.withColumn("region_name_cleaned", cleaned_name)


def squash_whitespace(df: DataFrame, column: str = "region_name_final") -> DataFrame:
    """Remove all whitespace from `column`."""
    return df.withColumn(column, names.remove_whitespace(col(column)))


def resolve_alias(df: DataFrame, aliases: DataFrame, mode: AliasMode) -> DataFrame:
    """Add `picked`: the alias row matching `region_name_cleaned`, or null if there is none.

    Country-specific aliases take precedence over global ones and never apply to other countries.
    """
    cleaned_name = col("region_name_cleaned")
    join_key = (
        names.remove_whitespace(cleaned_name)
        if mode is AliasMode.COMPACT
        else cleaned_name
    )
    alias_row = struct("alias", "country_name", "canonical")
    is_global = col("country_name").isNull()
    country_df = aliases.filter(~is_global).select(
        "alias", "country_name", alias_row.alias("_own")
    )
    global_df = aliases.filter(is_global).select("alias", alias_row.alias("_general"))
    return (
        df.withColumn("alias", join_key)
        .transform(reference_join, country_df, ["alias", "country_name"])
        .transform(reference_join, global_df, ["alias"])
        .select(*df.columns, coalesce("_own", "_general").alias("picked"))
    )


def apply_region_aliases(
    df: DataFrame, aliases: DataFrame, mode: AliasMode = AliasMode.LITERAL
) -> DataFrame:
    """Add `region_name_final`: the alias's canonical name, falling back to the cleaned name."""
    name = coalesce("picked.canonical", "region_name_cleaned")
    return (
        resolve_alias(df, aliases, mode)
        .withColumn("region_name_final", name)
        .drop("picked")
    )


def normalize_region_names(
    df: DataFrame,
    aliases: DataFrame,
    mode: AliasMode = AliasMode.LITERAL,
    words: Sequence[str] = names.ADMIN_WORDS,
) -> DataFrame:
    """Recompute `region_name_cleaned` and `region_name_final` from `region_name`."""
    return (
        strip_admin_words(df, words)
        .transform(apply_region_aliases, aliases, mode)
        .transform(squash_whitespace)
    )


def clean_trends(
    df: DataFrame,
    aliases: DataFrame,
    mode: AliasMode = AliasMode.LITERAL,
    words: Sequence[str] = names.ADMIN_WORDS,
) -> DataFrame:
    """Parse dates and normalize region names. This transform is idempotent."""
    return normalize_region_names(coerce_dates(df), aliases, mode, words)


def add_region_match_key(df: DataFrame, column: str = "region_name_final") -> DataFrame:
    """Add `region_name_norm`, a normalized key for matching regions across spelling variants."""
    return df.withColumn("region_name_norm", names.match_key(col(column)))


def region_name_map(
    observations: DataFrame, aliases: DataFrame, mode: AliasMode = AliasMode.LITERAL
) -> DataFrame:
    """Return the cleaned name, final name and `row_count` per (country_name, region_name).

    Rows are aggregated first so that string processing runs only once per name.
    """
    keys = ["country_name", "region_name"]
    counts = observations.groupBy(*keys).agg(count("*").alias("row_count"))
    normalized = normalize_region_names(counts, aliases, mode)
    return normalized.select(
        *keys, "region_name_cleaned", "region_name_final", "row_count"
    )


def compare_alias_modes(observations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the compact-mode region name map; `changed` flags differences from literal mode."""
    literal = region_name_map(observations, aliases)
    compact = normalize_region_names(
        literal.withColumn("literal_name", col("region_name_final")),
        aliases,
        AliasMode.COMPACT,
    )
    changed = ~col("region_name_final").eqNullSafe(col("literal_name"))
    return compact.select(
        *literal.drop("row_count").columns, changed.alias("changed"), "row_count"
    )


def attach_term_groups(
    df: DataFrame,
    groups: DataFrame,
    common_first: bool = False,
    further: Sequence[str] = (),
) -> DataFrame:
    """Add `normalized_term`, the group label for the row's translation, and `final_term`.

    `final_term` falls back to the translation. The join is null-safe, and duplicate translations
    in `groups` produce one output row per match. `common_first` uses a skew-aware join, which
    reduces shuffling when `df` is cheap to rescan and many rows share a translation.
    `further` lists additional columns to include from `groups`.
    """
    labels = groups.select("translate", "normalized_term", *further)
    if common_first:
        labelled = skew_aware_join(df, labels, ["translate"])
    else:
        labelled = lookup_join(df, labels, ["translate"], null_safe=True)
    return labelled.withColumn("final_term", coalesce("normalized_term", "translate"))


def attach_iso3(
    df: DataFrame, countries: DataFrame, by: str, name: str = "iso3"
) -> DataFrame:
    """Add the ISO alpha-3 code, joining on `country_name` or `country_code`; null if unmatched."""
    return reference_join(df, countries.select(by, col("iso3").alias(name)), [by])
