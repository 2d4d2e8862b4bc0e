"""Helpers for intermediate results shared across query modules."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from termatlas.operators import cleaning, slices
from termatlas.operators.boundaries import country_boundaries
from termatlas.scratch import create_temp_folder
from termatlas.sources import extracts
from termatlas.sources.geojson import scan_boundaries
from termatlas.sources.inputs import Inputs
from termatlas.sources.warehouse import Warehouse


def get_ranked_facts(inputs: Inputs) -> DataFrame:
    """Build the ranked facts from the observations."""
    return slices.build_ranked_facts(inputs["observations"], inputs["region_aliases"])


def get_region_name_map(inputs: Inputs) -> DataFrame:
    """Build the region name mapping from the observations."""
    return cleaning.region_name_map(inputs["observations"], inputs["region_aliases"])


def get_boundaries(inputs: Inputs) -> DataFrame:
    """Return the boundaries of each country in the reference table."""
    boundaries_df = scan_boundaries(inputs["boundary_files"])
    return country_boundaries(boundaries_df, inputs["country_reference"])


def get_parsed_lines(inputs: Inputs) -> DataFrame:
    """Parse the lines of the input CSV files into observation columns."""
    return extracts.parse_lines(extracts.split_document_lines(inputs["csv_files"]))


def get_load_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the observations, region aliases and term groups required by every load."""
    return inputs["observations"], inputs["region_aliases"], inputs["term_groups"]


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse, isolated from other queries."""
    return Warehouse(
        spark, create_temp_folder(spark, "warehouse"), f"termatlas_{uuid.uuid4().hex}"
    )
