"""Read and write the published CSV tables in a dialect that preserves arbitrary text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from termatlas import schemas
from termatlas.functions.dates import parse_date
from termatlas.sources.extracts import scan_csv
from termatlas.sources.files import get_overwrite_writer

# Escape quotes by doubling them, treat backslashes as literals and keep surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark cannot split multiline CSV files on read, so cap their size.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: str, compression: str | None = None) -> None:
    """Overwrite the CSV table in `folder`, with a header in every file and no index column."""
    writer = get_overwrite_writer(df, folder).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(folder, lineSep="\n", compression=compression)


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` without staging it. Empty strings are read as null."""
    reader = spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, enforceSchema=False
    )
    return reader.schema(schema).csv(folder)


def scan_cleaned_csv(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read cleaned observations from CSV files with any column order. See `scan_csv`.

    Only empty fields are null, so `NA` is preserved as a code or region name.
    """
    # Read the score as a string so that NaN and infinite values are preserved.
    read_schema = schemas.columns(schemas.CLEANED, score=schemas.TEXT)
    df = scan_csv(
        spark, path, read_schema, [""], multi_line=True, quarantine=quarantine_path
    )
    date_cols = {name: parse_date(col(name)) for name in schemas.DATE_COLUMNS}
    return df.withColumns(date_cols | {"score": col("score").try_cast("double")})


def scan_term_groups(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read term groups in any column order. An empty field is null; `""` is an empty string."""
    return scan_csv(spark, path, schemas.TERM_GROUPS, [], multi_line, quarantine_path)
