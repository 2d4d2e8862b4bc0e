"""Post-load row count reconciliation.

The global view counts raw rows, while the regional view counts the star schema's top-five facts.
This module breaks down the difference between the two counts for each country.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, row_number, when

from termatlas.functions.ranks import TOP_RANKS
from termatlas.operators.cleaning import coerce_dates
from termatlas.operators.filters import all_not_null
from termatlas.operators.joins import lookup_join
from termatlas.operators.keys import stack
from termatlas.operators.ordering import in_ranges
from termatlas.operators.star import star_join
from termatlas.schemas import FACTS
from termatlas.scratch import materialize

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (
    "raw_rows",
    "wide_rows",
    "out_of_band_rows",
    "unkeyed_rows",
    "merged_rows",
    "moved_out",
    "moved_in",
    "joined_rows",
    "retranslated_rows",
)
_EXPECTED_ROWS_EXPR = (
    "raw_rows - out_of_band_rows - unkeyed_rows - merged_rows - moved_out + moved_in"
)


def reconcile(
    observations: DataFrame, wide: DataFrame, star_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile the raw, wide and joined row counts for each `country_name`.

    Rows may be dropped for ranking outside the top five or having a null key, deduplicated into
    one fact, or reassigned when the country dimension has a different name for their code.
    """
    in_rank_band = col("rank").between(1, TOP_RANKS).eqNullSafe(True)
    has_keys = all_not_null("country_code", "region_name", "term")
    dim_terms = star_tables["terms"].selectExpr("term", "translate AS kept")
    dim_countries = star_tables["countries"].selectExpr(
        "country_code", "country_name AS shown"
    )
    eligible = coerce_dates(observations.filter(in_rank_band & has_keys))
    translation_counts = eligible.groupBy("country_name", "term", "translate").count()
    retranslated = lookup_join(translation_counts, dim_terms, ["term"]).filter(
        "NOT translate <=> kept"
    )
    fact_counts = lookup_join(
        materialize(_count_facts(eligible)), dim_countries, ["country_code"]
    )
    retained_count = when(
        col("country_name").eqNullSafe(col("shown")), col("own")
    ).otherwise(0)
    canonical_counts = fact_counts.withColumn("country_name", col("shown"))

    def select_counts(df: DataFrame, **counts: Column | int) -> DataFrame:
        count_cols = (
            lit(count).cast("long").alias(name) for name, count in counts.items()
        )
        return df.select("country_name", *count_cols)

    partial_counts = {
        "raw": select_counts(
            observations,
            raw_rows=1,
            out_of_band_rows=~in_rank_band,
            unkeyed_rows=in_rank_band & ~has_keys,
        ),
        "wide": select_counts(wide, wide_rows=1),
        "joined": select_counts(star_join(star_tables), joined_rows=1),
        # `moved_in` is all facts under a canonical country name, minus those that already had it.
        "shown": select_counts(canonical_counts, moved_in=col("firsts")),
        "own": select_counts(
            fact_counts,
            merged_rows=col("rows") - col("own"),
            moved_out=col("own") - retained_count,
            moved_in=-retained_count,
        ),
        "retranslated": select_counts(retranslated, retranslated_rows=col("count")),
    }
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    reconciliation = materialize(
        stack("part", partial_counts).groupBy("country_name").agg(*totals)
    )
    if mismatch_count := find_count_mismatches(reconciliation).count():
        log.warning("%d countries do not balance", mismatch_count)
    else:
        log.info("Every country balances")
    return reconciliation


def find_count_mismatches(reconciliation: DataFrame) -> DataFrame:
    """Return the countries whose joined row count differs from the expected count."""
    return reconciliation.filter(f"joined_rows != {_EXPECTED_ROWS_EXPR}")


def _count_facts(eligible: DataFrame) -> DataFrame:
    """Count `rows` and distinct facts (`own`) per country name and code, shuffling the rows once.

    A fact that appears under several country names is counted in `firsts` for only one of them.
    """
    name_rank = row_number().over(
        Window.partitionBy(*FACTS.names).orderBy("country_name")
    )
    return (
        eligible.select("country_name", *FACTS.names)
        .transform(in_ranges, "country_code", "region_name", "week", "term")
        .groupBy("country_name", *FACTS.names)
        .count()
        .withColumn("is_first", name_rank == 1)
        .groupBy("country_name", "country_code")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("own"),
            count_if("is_first").alias("firsts"),
        )
    )
