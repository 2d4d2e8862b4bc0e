"""Full loads of raw or cleaned observations into the warehouse or a SQL database."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from termatlas.operators import audits, cleaning, keys, star
from termatlas.operators.boundaries import (
    best_boundary_match,
    poor_match_counts,
    poor_region_matches,
)
from termatlas.operators.cleaning import AliasMode
from termatlas.operators.joins import lookup_join
from termatlas.plans.publishing import publish
from termatlas.schemas import WIDE
from termatlas.scratch import materialize
from termatlas.session import run_concurrently
from termatlas.sources.jdbc import SqlDatabase
from termatlas.sources.warehouse import QUARANTINE_TABLE, Warehouse

log = logging.getLogger(__name__)

# Dependency order: each table is loaded after the tables it references.
_TABLE_LOAD_ORDER = (("countries",), ("regions", "terms"), ("trends",))


class KeyConstraintError(RuntimeError):
    """Raised before publishing if a load violates a primary or foreign key constraint."""


@dataclass(frozen=True)
class StarSchema:
    """The four star schema `tables` and the `rejected` dimension versions of a load."""

    tables: dict[str, DataFrame]
    rejected: DataFrame


def build_wide_rows(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    mode: AliasMode = AliasMode.LITERAL,
) -> DataFrame:
    """Clean the observations and attach their term groups. Any extra columns come first."""
    extra_cols = [column for column in observations.columns if column not in WIDE.names]
    # Join the term groups first: this join may shuffle, and rows are narrower before cleaning.
    with_groups = cleaning.attach_term_groups(observations, groups, common_first=True)
    return cleaning.clean_trends(with_groups, aliases, mode).select(
        *extra_cols, *WIDE.names
    )


def build_dimensions(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    mode: AliasMode = AliasMode.LITERAL,
) -> dict[str, DataFrame]:
    """Build the three dimensions concurrently, flagging the accepted versions."""
    versions = star.build_dimension_versions(observations, aliases, groups, mode)
    tasks = (
        partial(materialize, star.flag_accepted_versions(df, name))
        for name, df in versions.items()
    )
    return dict(zip(versions, run_concurrently(observations.sparkSession, *tasks)))


def build_star(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    mode: AliasMode = AliasMode.LITERAL,
) -> StarSchema:
    """Build the four star schema tables concurrently, each reading only the columns it needs."""
    versions, facts = run_concurrently(
        observations.sparkSession,
        partial(build_dimensions, observations, aliases, groups, mode),
        partial(star.fact_trends, observations),
    )
    dimensions = {name: star.get_accepted_rows(df) for name, df in versions.items()}
    return StarSchema({**dimensions, "trends": facts}, star.get_rejected_rows(versions))


def publish_star(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Validate key constraints, stage the tables in dependency order and publish them together."""
    # The check collects at most one row per constraint. The catalog is prepared while it runs.
    collect_violations = keys.broken_constraints(tables).collect
    violations, load_id = run_concurrently(
        warehouse.spark, collect_violations, warehouse.begin_load
    )
    if violations:
        raise KeyConstraintError(
            "; ".join(f"{name}: {count} findings" for name, count in violations)
        )
    for table_names in _TABLE_LOAD_ORDER:
        tasks = (
            partial(warehouse.stage, load_id, name, tables[name])
            for name in table_names
        )
        run_concurrently(warehouse.spark, *tasks)
    warehouse.publish(load_id)
    log.info("Published load %d in %s", load_id, warehouse.database)
    return warehouse.star(load_id)


def load_star(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    warehouse: Warehouse,
    mode: AliasMode = AliasMode.LITERAL,
) -> dict[str, DataFrame]:
    """Replace the four star schema tables and return the stored tables."""
    return publish_star(
        build_star(observations, aliases, groups, mode).tables, warehouse
    )


def load_wide_table(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    warehouse: Warehouse,
    mode: AliasMode = AliasMode.LITERAL,
) -> DataFrame:
    """Replace the wide table and return its stored rows."""
    return warehouse.replace_wide_table(
        build_wide_rows(observations, aliases, groups, mode)
    )


def audit_region_names(
    observations: DataFrame,
    aliases: DataFrame,
    boundaries: DataFrame,
    output_dir: str,
    mode: AliasMode = AliasMode.LITERAL,
) -> DataFrame:
    """Write the `poor_region_matches` report and its counts, and return the poor matches."""
    matches = best_boundary_match(
        cleaning.region_name_map(observations, aliases, mode), boundaries
    )
    poor_matches = publish(
        poor_region_matches(matches), f"{output_dir}/load_audits/poor_region_matches"
    )
    publish(
        poor_match_counts(poor_matches), f"{output_dir}/load_audits/poor_match_counts"
    )
    return poor_matches


def load_audited_wide_table(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    boundaries: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    mode: AliasMode = AliasMode.LITERAL,
) -> DataFrame:
    """Like `load_wide_table`, but flag regions with no good boundary match as `poor_match`."""
    join_keys = ["country_name", "region_name_final"]
    poor_matches = audit_region_names(
        observations, aliases, boundaries, output_dir, mode
    )
    flags = poor_matches.select("country", "region_in_dataset", lit(True)).toDF(
        *join_keys, "poor_match"
    )
    flagged = lookup_join(
        build_wide_rows(observations, aliases, groups, mode), flags, join_keys
    )
    return warehouse.replace_wide_table(flagged.fillna({"poor_match": False}))


def load_star_schema(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    warehouse: Warehouse,
    mode: AliasMode = AliasMode.LITERAL,
) -> DataFrame:
    """Replace the wide table and star schema, and return stored and rejected counts per table.

    Rejected dimension versions are written to the warehouse's `quarantine` path with the reason.
    """
    wide, star_schema = run_concurrently(
        observations.sparkSession,
        partial(load_wide_table, observations, aliases, groups, warehouse, mode),
        partial(build_star, observations, aliases, groups, mode),
    )
    rejected, published = run_concurrently(
        observations.sparkSession,
        partial(
            publish, star_schema.rejected, f"{warehouse.location}/{QUARANTINE_TABLE}"
        ),
        partial(publish_star, star_schema.tables, warehouse),
    )
    stored = {"wide": wide, **published}
    rejected_counts = rejected.groupBy("table_name").agg(
        F.count("*").alias("rejected_rows")
    )
    return (
        count_table_rows(stored, "stored_rows")
        .join(rejected_counts, "table_name", "left")
        .fillna(0)
    )


def load_database(
    observations: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    database: SqlDatabase,
    mode: AliasMode = AliasMode.LITERAL,
) -> DataFrame:
    """Replace the star schema in a SQL database and read back the regional view's star join."""
    database.replace_star(build_star(observations, aliases, groups, mode).tables)
    return database.star_join()


def count_table_rows(tables: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    """Return one row per `table_name`, with its row count in `count_col`."""
    counts = {
        table: audits.row_count(df).toDF(count_col) for table, df in tables.items()
    }
    return keys.stack("table_name", counts)
