"""Split observations into a star schema (three dimensions and a fact table) and join them back.

Raw rows can conflict: a code may have two country names, or a term two translations. Each dimension
therefore starts with every version of every key and its `row_count`, and is then deduplicated to
one version per key. Rows are aggregated before enrichment, so joins run on versions, not raw rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit, when

from termatlas.operators import cleaning
from termatlas.operators.cleaning import AliasMode
from termatlas.operators.filters import filter_rank_band, all_not_null
from termatlas.operators.joins import join_on, lookup_join
from termatlas.operators.keys import stack
from termatlas.operators.ordering import first_per_group, in_ranges, add_row_numbers
from termatlas.schemas import FACTS, PRIMARY_KEYS, STAR_TABLES
from termatlas.scratch import materialize

JOINED_COLUMNS = (
    "country_name",
    "country_code",
    "region_name",
    "region_name_final",
    "term",
    "translate",
    "week",
    "rank",
)
_REGION_COLUMNS = ["country_name", *PRIMARY_KEYS["regions"]]
_FACT_ORDER = ["week", "country_code", "region_name", "refresh_date", "rank", "term"]


def build_country_versions(observations: DataFrame) -> DataFrame:
    """Count rows for each combination of country code and name."""
    return _count_rows(observations, STAR_TABLES["countries"].names)


def build_region_versions(
    observations: DataFrame, aliases: DataFrame, mode: AliasMode = AliasMode.LITERAL
) -> DataFrame:
    """Count rows for each region and pair of derived names.

    Aliases are keyed by country name, which can vary for the same region.
    """
    return _aggregate_region_names(
        _count_rows(observations, _REGION_COLUMNS), aliases, mode
    )


def build_term_versions(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Count rows for each combination of term, translation and group label."""
    term_counts = _count_rows(observations, ["term", "translate"])
    return _sum_rows(
        cleaning.attach_term_groups(term_counts, groups), STAR_TABLES["terms"].names
    )


def build_dimension_versions(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    mode: AliasMode = AliasMode.LITERAL,
) -> dict[str, DataFrame]:
    """Build each dimension's versions, keyed by table name. Countries and regions share a scan."""
    region_counts = materialize(_count_rows(observations, _REGION_COLUMNS))
    return {
        "countries": _sum_rows(region_counts, STAR_TABLES["countries"].names),
        "regions": _aggregate_region_names(region_counts, aliases, mode),
        "terms": build_term_versions(observations, groups),
    }


def get_most_frequent_versions(versions: DataFrame, table: str) -> DataFrame:
    """Return the most frequent version of each key. Ties go to the smallest values, nulls last."""
    key = PRIMARY_KEYS[table]
    columns = STAR_TABLES[table].names
    order = [desc("row_count"), *(asc_nulls_last(c) for c in columns if c not in key)]
    return first_per_group(versions, key, order).select(*columns)


def flag_accepted_versions(versions: DataFrame, table: str) -> DataFrame:
    """Add `kept`: whether a version is the one that the dimension `table` stores for its key."""
    most_frequent = get_most_frequent_versions(versions, table).withColumn(
        "kept", all_not_null(*PRIMARY_KEYS[table])
    )
    # Join on all dimension columns, not just the key, to avoid skew from keys with many versions.
    return join_on(versions, most_frequent, STAR_TABLES[table].names, "left").fillna(
        {"kept": False}
    )


def get_accepted_rows(versions: DataFrame) -> DataFrame:
    """Return the accepted versions in the dimension table's schema."""
    return versions.filter("kept").drop("row_count", "kept")


def get_rejected_rows(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rejected versions from all dimensions, each with its rejection `reason`."""

    def select_rejected(name: str) -> DataFrame:
        reason = when(
            all_not_null(*PRIMARY_KEYS[name]), "another version won"
        ).otherwise("null key")
        return versions[name].filter(~col("kept")).select(reason.alias("reason"), "*")

    return stack("table_name", {name: select_rejected(name) for name in versions}).drop(
        "kept"
    )


def deduplicate_facts(observations: DataFrame) -> DataFrame:
    """Deduplicate facts and order them by week. Rows differing only in date format are duplicates.

    Each task buffers its bounded partition once: the same sort orders rows and groups duplicates.
    """
    facts = cleaning.coerce_dates(observations).select(*FACTS.names)
    # Adding zero normalizes -0.0 to 0.0, so equal scores cast to equal strings. Using the numeric
    # score as a key would trigger an extra shuffle.
    facts = facts.withColumn("score", col("score") + lit(0))
    dedup_keys = [*_FACT_ORDER, col("score").cast("string")]
    partitioned = in_ranges(facts, *dedup_keys, recurring=["term"])
    return first_per_group(partitioned, dedup_keys, ["score"]).sortWithinPartitions(
        *_FACT_ORDER
    )


def assign_trend_ids(facts: DataFrame, start: int = 1) -> DataFrame:
    """Assign each fact a gapless, sequential `trend_id`."""
    numbered = add_row_numbers(facts, "trend_id", start=start, compression="zstd")
    return numbered.select("trend_id", *facts.columns)


def fact_trends(observations: DataFrame) -> DataFrame:
    """Build the trends fact table."""
    return assign_trend_ids(deduplicate_facts(observations))


def star_join(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Inner join the top-five facts to their country, region and term. Null keys never match."""
    attributes = {
        "countries": "country_name",
        "regions": "region_name_final",
        "terms": "translate",
    }
    joined = filter_rank_band(tables["trends"])
    # Join terms first, while the rows are still narrow, since that is the join that may shuffle.
    for name in ("terms", "regions", "countries"):
        key = PRIMARY_KEYS[name]
        joined = lookup_join(
            joined, tables[name].select(*key, attributes[name]), key, "inner"
        )
    return joined.select(*JOINED_COLUMNS)


def remap_region_final(df: DataFrame, name_map: DataFrame) -> DataFrame:
    """Replace `region_name_final` with the value from `name_map`, or null if there is no match.

    The previous value is preserved as `stored_region_name_final`.
    """
    join_keys = ["country_name", "region_name"]
    renamed = df.withColumnRenamed("region_name_final", "stored_region_name_final")
    remapped = lookup_join(
        renamed,
        name_map.select(*join_keys, "region_name_final"),
        join_keys,
        null_safe=True,
    )
    return remapped.select(*df.columns, "stored_region_name_final")


def _aggregate_region_names(
    region_counts: DataFrame, aliases: DataFrame, mode: AliasMode
) -> DataFrame:
    return _sum_rows(
        cleaning.normalize_region_names(region_counts, aliases, mode),
        STAR_TABLES["regions"].names,
    )


def _count_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(count("*").alias("row_count"))


def _sum_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.sum("row_count").alias("row_count"))
