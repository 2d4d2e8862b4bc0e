"""Ingestion queries for raw CSV files and GeoJSON boundary files."""

from pyspark.sql import DataFrame, SparkSession

from termatlas.plans import extract, reports
from termatlas.queries.cleaning import date_sql
from termatlas.scratch import create_temp_folder
from termatlas.sources.extracts import split_document_lines
from termatlas.sources.inputs import Inputs


def extract_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on all raw CSV files and return typed records with their file names."""
    lines = split_document_lines(Inputs(spark, data_dir)["csv_files"])
    return extract.extract_csv(lines, create_temp_folder(spark, "extract")).records


def scan_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per region in the boundary files, with its name and bounding box."""
    boundary_files = Inputs(spark, data_dir)["boundary_files"]
    return reports.write_boundary_report(
        boundary_files, create_temp_folder(spark, "boundaries")
    )


BOUNDARY_FEATURES_SQL = r"""
SELECT iso3, position::INT AS position, feature ->> '$.properties.NAME_1' AS boundary_name,
       replace(boundary_name, ' ', '') AS match_name, feature
FROM (
    SELECT iso3, unnest(features) AS feature, unnest(range(len(features))) AS position
    FROM (
        SELECT regexp_extract(file_name, '^bounds_(.+)_1\.json$', 1) AS iso3,
               json_extract(try_cast(content AS JSON), '$.features[*]') AS features
        FROM boundary_files
    ) WHERE iso3 <> ''
) WHERE boundary_name IS NOT NULL
"""
SCAN_BOUNDARIES_SQL = f"""
SELECT iso3, position, boundary_name, match_name, len(lon) AS point_count,
       list_min(lon) AS min_lon, list_max(lon) AS max_lon,
       list_min(lat) AS min_lat, list_max(lat) AS max_lat
FROM (
    SELECT *, json_extract(feature, '$.geometry.coordinates[*][*][*][0]')::DOUBLE[] AS lon,
           json_extract(feature, '$.geometry.coordinates[*][*][*][1]')::DOUBLE[] AS lat
    FROM ({BOUNDARY_FEATURES_SQL})
)
"""


def study_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top-five observations of the two study weeks as CSV and return them."""
    observations = Inputs(spark, data_dir)["observations"]
    return extract.study_subset(observations, create_temp_folder(spark, "study"))


STUDY_SUBSET_SQL = f"""
SELECT * FROM observations
WHERE rank BETWEEN 1 AND 5 AND {date_sql("week")} IN (DATE '2025-03-16', DATE '2025-03-25')
"""
