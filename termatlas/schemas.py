"""Schema definitions for the inputs and stored tables. All columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def columns(*base_schemas: StructType, **extra_columns: DataType) -> StructType:
    """Merge schemas and extra columns. A repeated name keeps its first position and last type."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


DATE_COLUMNS = ("week", "refresh_date")

# Each row records a term's rank for a region and week, as of a refresh date.
OBSERVATIONS = columns(
    country_name=TEXT,
    country_code=TEXT,
    region_name=TEXT,
    region_code=TEXT,
    term=TEXT,
    translate=TEXT,
    week=TEXT,
    refresh_date=TEXT,
    score=DOUBLE,
    rank=INT,
)
CLEANED = columns(
    OBSERVATIONS,
    week=DATE,
    refresh_date=DATE,
    region_name_cleaned=TEXT,
    region_name_final=TEXT,
)
WIDE = columns(CLEANED, normalized_term=TEXT, final_term=TEXT)

OBSERVATION_UPDATES = columns(columns(batch_no=INT), OBSERVATIONS)
DOCUMENTS = columns(file_name=TEXT, content=TEXT)
TERM_GROUPS = columns(translate=TEXT, normalized_term=TEXT)
TERM_VECTORS = columns(translate=TEXT, vector=ArrayType(FloatType()))
REGION_ALIASES = columns(alias=TEXT, canonical=TEXT, country_name=TEXT)
COUNTRY_REFERENCE = columns(
    country_name=TEXT, country_code=TEXT, iso3=TEXT, latin_script=BOOLEAN
)
STOP_WORDS = columns(word=TEXT)
DASHBOARD_REQUESTS = columns(
    request_id=LONG,
    country_name=TEXT,
    region=TEXT,
    weeks=ArrayType(DATE),
    translated=BOOLEAN,
)
TRANSLATION_REVIEWS = columns(
    review_id=LONG, term=TEXT, translate=TEXT, is_correct=BOOLEAN
)

FACTS = columns(
    term=TEXT,
    region_name=TEXT,
    country_code=TEXT,
    week=DATE,
    score=DOUBLE,
    refresh_date=DATE,
    rank=INT,
)

# Star schema tables in dependency order: parent tables before child tables.
STAR_TABLES = {
    "countries": columns(country_code=TEXT, country_name=TEXT),
    "regions": columns(
        region_name=TEXT,
        country_code=TEXT,
        region_name_cleaned=TEXT,
        region_name_final=TEXT,
    ),
    "terms": columns(term=TEXT, translate=TEXT, final_term=TEXT),
    "trends": columns(columns(trend_id=LONG), FACTS),
}
DIMENSIONS = ("countries", "regions", "terms")
PRIMARY_KEYS = {
    "countries": ["country_code"],
    "regions": ["region_name", "country_code"],
    "terms": ["term"],
    "trends": ["trend_id"],
}
# (child, parent) pairs. Each foreign key uses the same column names as the parent's primary key.
FOREIGN_KEYS = (("regions", "countries"), ("trends", "regions"), ("trends", "terms"))
