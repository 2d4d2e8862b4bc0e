"""Strict load that accepts or rejects each input file as a whole, based on key validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest

from termatlas.operators.joins import lookup_join
from termatlas.operators.keys import bad_dimension_keys
from termatlas.plans.load import build_wide_rows
from termatlas.plans.publishing import publish
from termatlas.schemas import DIMENSIONS, STAR_TABLES
from termatlas.scratch import materialize

_BAD_KEY_COUNT_COLUMNS = {
    "countries": "bad_country_keys",
    "regions": "bad_region_keys",
    "terms": "bad_term_keys",
}


def validate_file_keys(
    files: DataFrame,
    records: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Validate the dimension keys in `records` and return one result per `file_name` in `files`.

    A key is invalid if it contains a null or has conflicting versions within the file. Writes
    `bad_keys`, then `verdicts`, and finally the wide rows of the valid files as `accepted_rows`.
    """
    records = materialize(records)
    wide_rows = build_wide_rows(records, aliases, groups)
    versions = {
        dim: wide_rows.select("file_name", *STAR_TABLES[dim].names).distinct()
        for dim in DIMENSIONS
    }
    bad_keys = publish(
        bad_dimension_keys(versions, by=["file_name"]), f"{output_dir}/bad_keys"
    )

    row_counts = records.groupBy("file_name").agg(count("*").alias("row_count"))
    bad_key_counts = bad_keys.groupBy("file_name").agg(
        *(
            count_if(col("table_name") == table).alias(name)
            for table, name in _BAD_KEY_COUNT_COLUMNS.items()
        )
    )
    validation_results = publish(
        files.select("file_name")
        .join(row_counts, "file_name", "left")
        .join(bad_key_counts, "file_name", "left")
        .fillna(0)
        .withColumn("accepted", greatest(*_BAD_KEY_COUNT_COLUMNS.values()) == 0),
        f"{output_dir}/verdicts",
    )
    valid_files = validation_results.filter("accepted").select("file_name")
    accepted = lookup_join(records, valid_files, ["file_name"], "left_semi")
    publish(build_wide_rows(accepted, aliases, groups), f"{output_dir}/accepted_rows")
    return validation_results
