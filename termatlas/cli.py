"""Command-line interface with one subcommand per job. Exits with status 1 if the job fails."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termatlas.functions.ranks import TOP_RANKS
from termatlas.models.translation import fill_translations, translate_terms
from termatlas.operators.boundaries import country_boundaries
from termatlas.operators.cleaning import AliasMode
from termatlas.operators.slices import build_ranked_facts
from termatlas.operators.spelling import MAX_DISTANCE
from termatlas.operators.term_groups import MIN_POINTS
from termatlas.plans import (
    clean,
    extract,
    gate,
    grouping,
    incremental,
    load,
    refresh,
    reports,
)
from termatlas.plans.publishing import publish
from termatlas.plans.reconcile import reconcile
from termatlas.queries.catalog import discover_queries
from termatlas.session import build_session
from termatlas.sources import csv_tables, documents, extracts, geojson
from termatlas.sources.inputs import Inputs
from termatlas.sources.jdbc import SqlDatabase
from termatlas.sources.warehouse import Warehouse
from termatlas.streaming import aggregates, ingest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunContext:
    """Inputs and outputs for one run. Inputs come from `--data` unless an option overrides them."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.data)

    @property
    def output(self) -> str:
        return self.options.output

    @property
    def mode(self) -> AliasMode:
        return AliasMode(self.options.alias_mode)

    @property
    def aliases(self) -> DataFrame:
        return self.inputs["region_aliases"]

    @property
    def countries(self) -> DataFrame:
        return self.inputs["country_reference"]

    def lines(self) -> DataFrame:
        if self.options.csv:
            return extracts.read_csv_lines(
                self.spark, self.options.csv, self.options.multi_line
            )
        return extracts.split_document_lines(self.inputs["csv_files"])

    def observations(self) -> DataFrame:
        quarantine_path = f"{self.output}/rejected_csv/observations"
        if self.options.csv:
            csv_options = {
                "multi_line": self.options.multi_line,
                "quarantine": quarantine_path,
            }
            return extracts.scan_trends_csv(self.spark, self.options.csv, **csv_options)
        if self.options.cleaned_csv:
            return csv_tables.scan_cleaned_csv(
                self.spark, self.options.cleaned_csv, quarantine_path
            )
        return self.inputs["observations"]

    def facts(self) -> DataFrame:
        return build_ranked_facts(self.observations(), self.aliases, self.mode)

    def groups(self) -> DataFrame:
        if path := self.options.term_groups_csv:
            quarantine_path = f"{self.output}/rejected_csv/term_groups"
            return csv_tables.scan_term_groups(
                self.spark, path, self.options.multi_line, quarantine_path
            )
        return self.inputs["term_groups"]

    def boundaries(self) -> DataFrame:
        if self.options.boundaries:
            files = documents.read_documents(self.spark, self.options.boundaries)
        else:
            files = self.inputs["boundary_files"]
        parsed_boundaries = geojson.scan_boundaries(
            files, self.options.boundary_pattern
        )
        return country_boundaries(parsed_boundaries, self.countries)

    def warehouse(self) -> Warehouse:
        names = self.options.database, self.options.wide_table
        return Warehouse(self.spark, f"{self.output}/warehouse", *names)


def run_query(run: RunContext) -> None:
    """Run a predefined query and write the result as Parquet."""
    name = run.options.name
    publish(
        discover_queries()[name](run.spark, run.options.data), f"{run.output}/{name}"
    ).show()


def run_refresh(run: RunContext) -> None:
    """Extract, clean, load and report, in that order."""
    lookups = run.aliases, run.groups(), run.countries, run.boundaries()
    refresh.full_refresh(
        run.lines(), *lookups, run.warehouse(), run.output, run.mode
    ).show()


def run_extract(run: RunContext) -> None:
    """Parse raw CSV files into typed rows and quarantine malformed lines."""
    print(f"Read {extract.extract_csv(run.lines(), run.output).rows_read} rows")


def run_study(run: RunContext) -> None:
    """Export the observations for the selected weeks and rank range as CSV."""
    extract.study_subset(
        run.observations(), run.output, run.options.weeks, *run.options.ranks
    )


def run_audit(run: RunContext) -> None:
    """Check raw observations for missing values, invalid dates and inconsistent codes."""
    clean.write_raw_audit_report(run.observations(), run.countries, run.output).show()


def run_clean(run: RunContext) -> None:
    """Clean and audit the observations, and publish them as CSV."""
    lookups = run.aliases, run.countries, run.boundaries()
    clean.clean_and_export(run.observations(), *lookups, run.output, run.mode)
    for audit in (
        "poor_match_counts",
        "null_profile",
        "date_validity",
        "country_code_mismatches",
    ):
        run.spark.read.parquet(f"{run.output}/cleaning_audits/{audit}").show()


def run_load(run: RunContext) -> None:
    """Audit the region names and overwrite the warehouse's wide table and star schema."""
    observations = run.observations()
    warehouse = run.warehouse()
    load.audit_region_names(
        observations, run.aliases, run.boundaries(), run.output, run.mode
    )
    load.load_star_schema(
        observations, run.aliases, run.groups(), warehouse, run.mode
    ).show()
    if run.options.reconcile:
        reconciliation = reconcile(
            observations, warehouse.table(warehouse.wide_table), warehouse.star()
        )
        publish(reconciliation, f"{run.output}/load_audits/reconciliation").show()


def run_database_load(run: RunContext) -> None:
    """Overwrite the wide table and star schema in the SQL database set in the session config."""
    tables = run.observations(), run.aliases, run.groups()
    database = SqlDatabase.from_settings(run.spark)
    database.replace_table(
        run.options.wide_table, load.build_wide_rows(*tables, run.mode)
    )
    load.load_database(*tables, database, run.mode).show()


def run_gate(run: RunContext) -> None:
    """Load input files that pass key validation and reject failing files in their entirety."""
    csv_path = run.options.csv
    files = (
        documents.list_files(run.spark, csv_path)
        if csv_path
        else run.inputs["csv_files"]
    )
    parsed = extracts.parse_lines(run.lines())
    publish(
        extracts.get_rejected_records(parsed), f"{run.output}/rejected_csv/observations"
    )
    records = extracts.get_accepted_records(parsed)
    gate.validate_file_keys(
        files, records, run.aliases, run.groups(), run.output
    ).show()


def run_update(run: RunContext) -> None:
    """Apply all pending batches to the fact, term and chart tables."""
    facts = incremental.get_fact_table(run.spark, f"{run.output}/facts")
    terms = incremental.get_term_table(run.spark, f"{run.output}/terms")
    charts = incremental.get_chart_table(run.spark, f"{run.output}/charts")
    quarantine = incremental.get_quarantine_table(run.spark, f"{run.output}/unlisted")
    updates = run.inputs["observation_updates"]
    groups = run.groups()
    for batch_id, batch_df in incremental.iter_batches(run.observations(), updates):
        incremental.upsert_terms(terms, batch_id, batch_df, groups)
        incremental.append_new_facts(facts, batch_id, batch_df)
        incremental.merge_latest_charts(charts, quarantine, batch_id, batch_df)


def run_global_report(run: RunContext) -> None:
    """Write the leaderboard, the list of term groups and each group's reach."""
    reports.write_global_report(run.observations(), run.groups(), run.output).orderBy(
        "position"
    ).show()


def run_regional_report(run: RunContext) -> None:
    """Write metrics, map values, word weights and a rank table for each dashboard request."""
    requests = run.inputs["dashboard_requests"]
    stop_words = run.inputs["stop_words"]
    lookups = run.boundaries(), run.countries, stop_words
    reports.write_regional_report(requests, run.facts(), *lookups, run.output).show()


def run_map_layers(run: RunContext) -> None:
    """Write one GeoJSON layer per country, with each region's top term."""
    reports.export_map_layers(run.facts(), run.boundaries(), run.output)


def run_cluster(run: RunContext) -> None:
    """Cluster translations by spelling similarity and write the term groups as CSV."""
    cluster_params = run.options.max_distance, run.options.min_points
    grouping.publish_term_clusters(run.observations(), run.output, *cluster_params)


def run_tune_clusters(run: RunContext) -> None:
    """Find the clustering that best matches the curated groups, and write it as CSV."""
    grouping.tune_term_clusters(run.observations(), run.groups(), run.output).show()


def run_translate(run: RunContext) -> None:
    """Translate every term, and write the observations with missing translations filled in."""
    observations = run.observations()
    translations = translate_terms(observations, run.inputs["translation_reviews"])
    translations = publish(translations, f"{run.output}/translations")
    publish(
        fill_translations(observations, translations),
        f"{run.output}/translated_observations",
    )


_STREAMS = {
    "csv-ingest": lambda run: ingest.CsvIngest(
        run.spark, run.output, run.aliases, run.options.multi_line
    ),
    "wide-table": lambda run: ingest.WideTable(
        run.spark, run.output, run.aliases, run.groups()
    ),
    "distinct-facts": lambda run: ingest.DistinctFacts(run.spark, run.output),
    "latest-charts": lambda run: ingest.LatestCharts(run.spark, run.output),
    "leaderboard": lambda run: aggregates.Leaderboard(run.spark, run.output),
    "weekly-reach": lambda run: aggregates.WeeklyReach(
        run.spark, run.output, run.groups()
    ),
    "best-ranks": lambda run: aggregates.BestRanks(run.spark, run.output),
    "quality-monitor": lambda run: aggregates.QualityMonitor(
        run.spark, run.output, run.countries
    ),
}


def run_stream(run: RunContext) -> None:
    """Start or resume a streaming job. Each job needs its own output directory."""
    if run.options.job != "csv-ingest":
        stream = run.inputs.stream("observations")
    elif run.options.csv:
        stream = documents.watch_files(run.spark, run.options.csv)
    else:
        stream = run.inputs.stream("csv_files")
    _STREAMS[run.options.job](run).start(stream, run.options.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands and their options."""
    common_parser = argparse.ArgumentParser(add_help=False)
    add_option = common_parser.add_argument
    add_option(
        "--data", required=True, help="folder with the input tables as <name>.parquet"
    )
    add_option("--output", required=True, help="folder to write under")
    add_option("--csv", help="raw CSV file or folder to take the observations from")
    add_option(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    add_option("--cleaned-csv", help="cleaned CSV folder to take the observations from")
    add_option(
        "--term-groups-csv", help="CSV file or folder to take the term groups from"
    )
    add_option(
        "--boundaries", help="folder of GeoJSON documents to take the boundaries from"
    )
    add_option(
        "--boundary-pattern",
        default=geojson.FILE_NAME_PATTERN,
        help="pattern of a boundary file's name, whose group is the three-letter code",
    )
    add_option(
        "--alias-mode", choices=[mode.value for mode in AliasMode], default="literal"
    )
    add_option(
        "--database",
        default=Warehouse.database,
        help="name of the warehouse's database",
    )
    add_option(
        "--wide-table", default=Warehouse.wide_table, help="name of the wide table"
    )
    add_option("--master", help="Spark master, unless spark-submit sets it")

    parser = argparse.ArgumentParser(prog="termatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[RunContext], None]
    ) -> argparse.ArgumentParser:
        summary = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(action=action, command=name)
        return subparser

    add_command("refresh", run_refresh)
    add_command("extract", run_extract)
    add_study_arg = add_command("study", run_study).add_argument
    add_study_arg(
        "--weeks",
        nargs="+",
        type=datetime.date.fromisoformat,
        default=extract.STUDY_WEEKS,
    )
    add_study_arg(
        "--ranks", nargs=2, type=int, default=(1, TOP_RANKS), metavar=("BEST", "WORST")
    )
    add_command("audit", run_audit)
    add_command("clean", run_clean)
    add_load_arg = add_command("load", run_load).add_argument
    add_load_arg(
        "--reconcile", action="store_true", help="account for every raw row afterwards"
    )
    add_command("database-load", run_database_load)
    add_command("gate", run_gate)
    add_command("update", run_update)
    add_command("global-report", run_global_report)
    add_command("regional-report", run_regional_report)
    add_command("map-layers", run_map_layers)
    add_cluster_arg = add_command("cluster", run_cluster).add_argument
    add_cluster_arg(
        "--max-distance",
        type=int,
        default=MAX_DISTANCE,
        help="edits between neighbours",
    )
    add_cluster_arg(
        "--min-points",
        type=int,
        default=MIN_POINTS,
        help="size of a dense neighbourhood",
    )
    add_command("tune-clusters", run_tune_clusters)
    add_command("translate", run_translate)
    add_stream_arg = add_command("stream", run_stream).add_argument
    add_stream_arg("job", choices=_STREAMS)
    add_stream_arg(
        "--every", help="keep running, and look for input this often, e.g. '10 minutes'"
    )
    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termatlas").setLevel(logging.INFO)
    try:
        options.action(RunContext(build_session(options.master), options))
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0
