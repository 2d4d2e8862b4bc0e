"""Parse raw CSV extracts consisting of a header line followed by one record per line.

Extracts vary in column order, available columns and null representation. Spark's CSV reader
applies an explicit schema by position and supports only one null token, so this module reads the
files as text and maps each line to the schema using its own file's header.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    isnotnull,
    lead,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from termatlas import schemas
from termatlas.operators.joins import lookup_join
from termatlas.scratch import materialize
from termatlas.sources.documents import source_file_name
from termatlas.sources.files import get_overwrite_writer

log = logging.getLogger(__name__)

# Null tokens used by pandas and pandas-based exporters. Matched against the entire field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_NUMBER_PATTERN = (
    r"\A[+-]?(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))?\z"
)
# A quote between two ordinary characters neither opens nor closes a field.
_FIELD_QUOTE_PATTERN = r'(?<![^,"])"|"(?![^,"\r])'
_BYTE_ORDER_MARK = "\ufeff"


def split_document_lines(
    documents: DataFrame, accepted_only: bool = False
) -> DataFrame:
    """Split (file_name, content) rows into record lines with their `header` and `line_order`.

    `line_order` starts at 1. With `accepted_only`, malformed lines are dropped before numbering.
    """

    def has_no_extra_fields(line: Column) -> Column:
        comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
        return (comma_count < size("header")) | (
            size(_split_fields(line)) <= size("header")
        )

    lines = array_remove(split(replace("content", lit("\r\n"), lit("\n")), "\n"), "")
    # With a non-outer explode, Spark infers an input filter and splits every file three times.
    numbered_lines = posexplode_outer(
        F.filter("lines", has_no_extra_fields) if accepted_only else "lines"
    )
    return (
        documents.select("file_name", lines.alias("lines"))
        .withColumn("header", _split_header_fields(get("lines", 0)))
        .select("file_name", "header", numbered_lines.alias("line_order", "line"))
        .where(col("line_order") > 0)
    )


def read_csv_lines(
    spark: SparkSession, path: str | list[str], multi_line: bool = False
) -> DataFrame:
    """Read record lines from CSV files or a directory, splitting large files across tasks.

    With `multi_line`, quoted fields may contain line breaks, which are preserved in `line`.
    """
    block_start = col("_metadata.file_block_start").alias("block")
    # Line IDs are only stable within a single scan, so materialize the lines before reusing them.
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            "_metadata.file_path",
            source_file_name(),
            struct(block_start, monotonically_increasing_id().alias("id")).alias(
                "line_order"
            ),
            col("value").alias("line"),
        ),
        "zstd",
    )
    if multi_line:
        lines = _merge_multiline_records(lines)
    lines = lines.withColumn("line", regexp_replace("line", r"\r\z", "")).where(
        "line != ''"
    )
    lines = lines.withColumn("id", col("line_order.id"))
    first_blocks = lines.where(col("line_order.block") == 0).groupBy("file_path")
    header_ids = materialize(first_blocks.agg(F.min("id").alias("id")).select("id"))
    headers = materialize(
        lookup_join(lines, header_ids, ["id"], "inner").select(
            "file_path",
            col("id").alias("header_id"),
            _split_header_fields(col("line")).alias("header"),
        )
    )
    return (
        lookup_join(lines, headers, ["file_path"], "inner")
        .where(col("id") != col("header_id"))
        .select("file_name", "header", "line_order", "line")
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType = schemas.OBSERVATIONS,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse each line into `schema` by header name and flag malformed lines as `rejected`.

    Unknown columns are ignored. Missing columns, missing trailing fields and invalid numbers
    become null. So do empty fields, unless they are quoted and the empty string is not a null
    token. A line with more fields than its header is rejected and keeps its raw text in `line`.
    """

    def get_field(name: str) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1).alias(name)

    is_rejected = size("fields") > size("header")
    fields = (
        _split_fields(col("line"))
        if "" in null_tokens
        else _split_quoted_fields(col("line"))
    )
    raw_df = lines.withColumn("fields", fields).select(
        "file_name",
        "line_order",
        is_rejected.alias("rejected"),
        when(is_rejected, col("line")).alias("line"),
        *map(get_field, schema.names),
    )
    return raw_df.withColumns(
        {field.name: _cast_field(field, null_tokens) for field in schema}
    )


def get_accepted_records(parsed_df: DataFrame, keep_order: bool = False) -> DataFrame:
    """Return the accepted, typed rows with `file_name`, plus `line_order` if `keep_order`."""
    accepted_df = parsed_df.where(~col("rejected")).drop("rejected", "line")
    return accepted_df if keep_order else accepted_df.drop("line_order")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the `file_name` and `line` of each record with more fields than its header."""
    return parsed_df.where("rejected").select("file_name", "line")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Sequence[str],
    multi_line: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Parse a CSV file or directory once and materialize the rows as a columnar table.

    Rejected records are counted and overwrite the table in the `quarantine` directory. If
    `quarantine` is not set, any rejected record raises a ValueError.
    """
    lines = read_csv_lines(spark, path, multi_line)
    parsed_df = materialize(
        parse_lines(lines, schema, null_tokens).drop("line_order"), "zstd"
    )
    rejected_df = get_rejected_records(parsed_df)
    rejected_count = rejected_df.count()
    if quarantine:
        get_overwrite_writer(rejected_df, quarantine).parquet(quarantine)
        log.log(
            logging.WARNING if rejected_count else logging.INFO,
            "Quarantined %d records",
            rejected_count,
        )
    elif rejected_count:
        raise ValueError(
            f"{rejected_count} records in {path} have more fields than their header"
        )
    return get_accepted_records(parsed_df).drop("file_name")


def scan_trends_csv(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read observations from a raw CSV file or directory. See `scan_csv`."""
    return scan_csv(
        spark, path, schemas.OBSERVATIONS, null_tokens, multi_line, quarantine
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records whose quoted fields span multiple lines.

    Lines with an odd quote count are boundaries that alternately open and close a multiline
    record, so a running count of them across file blocks assigns each line to its record. An
    unterminated quote merges nothing. Only the lines being merged are sorted: IDs are consecutive
    within a block, so the lines between two boundaries can be found by ID range.
    """
    block_key = ["file_path", "block"]
    line_id = col("id")
    running_count = col("so_far")
    quote_count = regexp_count("line", lit(_FIELD_QUOTE_PATTERN))
    has_odd_quotes = col("line").contains('"') & (quote_count % 2 == 1)
    flagged_lines = lines.select("*", "line_order.*", has_odd_quotes.alias("odd"))
    block_stats = materialize(
        flagged_lines.groupBy(*block_key).agg(
            count_if("odd").alias("odd"),
            F.min("id").alias("start"),
            F.min(when(col("odd"), line_id)).alias("first_odd"),
            (F.max("id") + 1).alias("end"),
        )
    )
    if block_stats.where("odd > 0").isEmpty():
        return lines

    file_window = Window.partitionBy("file_path")
    block_window = Window.partitionBy(*block_key).orderBy("id")
    preceding_count = F.sum("odd").over(file_window.orderBy("block")) - col("odd")
    block_counts = block_stats.withColumns(
        {"before": preceding_count, "all": F.sum("odd").over(file_window)}
    )
    boundary_lines = materialize(
        lookup_join(
            flagged_lines.where("odd"),
            block_counts.select(*block_key, "before", "all", "end"),
            block_key,
        )
        .withColumn("so_far", col("before") + row_number().over(block_window))
        .withColumn("end", coalesce(lead("id").over(block_window), "end")),
        "zstd",
    )
    closing_index = running_count + running_count % 2
    is_closed = closing_index <= col("all")
    id_ranges = boundary_lines.select(
        "so_far", "all", (line_id + 1).alias("start"), "end"
    ).union(block_counts.select("before", "all", "start", coalesce("first_odd", "end")))
    quoted_ranges = id_ranges.where(
        (running_count % 2 == 1) & is_closed & (col("start") < col("end"))
    )
    ids = explode(sequence("start", col("end") - 1))
    interior_ids = materialize(quoted_ranges.select(ids.alias("id"), "so_far"))

    balanced_lines = flagged_lines.where("NOT odd")
    merge_cols = [*lines.columns, "so_far"]
    interior_lines = lookup_join(balanced_lines, interior_ids, ["id"], "inner").select(
        *merge_cols
    )
    sorted_lines = sort_array(collect_list(struct("line_order", "line")))["line"]
    merged_records = (
        interior_lines.union(boundary_lines.where(is_closed).select(*merge_cols))
        .groupBy("file_path", "file_name", closing_index)
        .agg(
            F.min("line_order").alias("line_order"),
            array_join(sorted_lines, "\n").alias("line"),
        )
        .select(*lines.columns)
        .union(boundary_lines.where(~is_closed).select(*lines.columns))
    )
    single_line_records = lookup_join(
        balanced_lines, interior_ids, ["id"], "left_anti"
    ).select(*lines.columns)
    return single_line_records.union(materialize(merged_records, "zstd"))


def _split_fields(line: Column) -> Column:
    return when(line.contains('"'), _split_quoted_fields(line)).otherwise(
        split(line, ",")
    )


def _split_quoted_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return transform(raw_fields, _unquote)


def _split_header_fields(line: Column) -> Column:
    return _split_fields(ltrim(line, lit(_BYTE_ORDER_MARK)))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).when(field != "", field)


def _cast_field(field: StructField, null_tokens: Sequence[str]) -> Column:
    text = col(field.name)
    if field.dataType == schemas.DOUBLE:
        value = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    elif field.dataType == schemas.INT:
        is_integer = text.rlike(_NUMBER_PATTERN) & (
            isnotnull(text.try_cast("int")) | _has_no_fraction(text)
        )
        value = when(is_integer, text.try_cast("double").try_cast("int"))
    else:
        value = text
    return when(~text.isin(list(null_tokens)), value)


def _has_no_fraction(number: Column) -> Column:
    """Check whether a numeric string is an integer once its exponent is applied."""
    integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    digit_count = length(rtrim(concat(integer_part, fraction), lit("0")))
    decimal_position = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0)
    )
    return (digit_count == 0) | (digit_count <= decimal_position)
