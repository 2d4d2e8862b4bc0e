"""Read and write GeoJSON boundaries: one FeatureCollection per country, one feature per region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    format_string,
    from_json,
    get,
    get_json_object,
    inline,
    json_array_length,
    lit,
    posexplode_outer,
    regexp_extract,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from termatlas.schemas import INT, LONG, TEXT, columns
from termatlas.sources.files import get_overwrite_writer

# The capture group is the three-letter country code.
FILE_NAME_PATTERN = r"\Abounds_(.+)_1\.json\z"

PROPERTIES = columns(
    GID_1=TEXT,
    GID_0=TEXT,
    COUNTRY=TEXT,
    NAME_1=TEXT,
    VARNAME_1=TEXT,
    NL_NAME_1=TEXT,
    TYPE_1=TEXT,
    ENGTYPE_1=TEXT,
    CC_1=TEXT,
    HASC_1=TEXT,
    ISO_1=TEXT,
)
LAYER_PROPERTIES = columns(position=INT, top_term=TEXT, top_count=LONG)

_POLYGON_TYPE = "array<array<array<double>>>"


def scan_boundaries(
    documents: DataFrame, pattern: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Return one row per named feature in each valid document, with its `position` in the file.

    `match_name` is `boundary_name` without spaces, and `geometry` is a JSON string.
    """
    name = col("feature.properties.NAME_1")
    return (
        _parse_documents(documents, pattern)
        .select("iso3", posexplode_outer("features").alias("position", "feature"))
        .filter(name.isNotNull())
        .select(
            "iso3",
            "position",
            name.alias("boundary_name"),
            replace(name, lit(" "), lit("")).alias("match_name"),
            "feature.properties",
            "feature.geometry",
        )
    )


def find_unreadable_files(
    documents: DataFrame, pattern: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Return the files that yield no boundaries, with the reason in `problem`."""
    reason = (
        when(col("iso3") == "", "unexpected file name")
        .when(~col("complete"), "not one complete JSON object")
        .when(coalesce(array_size("features"), lit(0)) == 0, "no features")
    )
    return (
        _parse_documents(documents, pattern)
        .select("file_name", reason.alias("problem"))
        .dropna()
    )


def with_extent(boundaries: DataFrame) -> DataFrame:
    """Add the point count and bounding box of each polygon or multipolygon."""
    rings = when(
        get_json_object("geometry", "$.type") == "Polygon",
        _parse_coordinates(_POLYGON_TYPE),
    ).otherwise(flatten(array_compact(_parse_coordinates(f"array<{_POLYGON_TYPE}>"))))
    longitudes = transform("points", lambda point: get(point, 0))
    latitudes = transform("points", lambda point: get(point, 1))
    extent_cols = {
        "point_count": coalesce(array_size("points"), lit(0)).cast("long"),
        "min_lon": array_min(longitudes),
        "max_lon": array_max(longitudes),
        "min_lat": array_min(latitudes),
        "max_lat": array_max(latitudes),
    }
    points = flatten(array_compact(rings))
    return (
        boundaries.withColumn("points", points).withColumns(extent_cols).drop("points")
    )


def write_map_layers(boundaries: DataFrame, folder: str) -> None:
    """Overwrite `folder` with one FeatureCollection per country, partitioned by `country_code`.

    Feature order and geometry are preserved, and the `LAYER_PROPERTIES` columns are added as
    properties. Each layer is built in a single task and is about the size of its source document.
    """
    properties = struct("properties.*", *LAYER_PROPERTIES.names)
    feature = format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        to_json(properties, {"ignoreNullFields": "false"}),
        coalesce("geometry", lit("null")),
    )
    sorted_features = sort_array(
        collect_list(struct("position", feature.alias("json")))
    )
    collection = format_string(
        '{"type":"FeatureCollection","country":%s,"features":[%s]}',
        to_json(struct("country_name", "country_code")),
        array_join(sorted_features["json"], ","),
    )
    layers = boundaries.groupBy("country_name", "country_code").agg(
        collection.alias("value")
    )
    get_overwrite_writer(layers.drop("country_name"), folder).partitionBy(
        "country_code"
    ).text(folder)


def read_map_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the map layers in `folder` as one row per feature."""
    schema = columns(
        _build_feature_collection_schema(columns(PROPERTIES, LAYER_PROPERTIES)),
        country=columns(country_name=TEXT),
    )
    return (
        spark.read.text(folder, recursiveFileLookup=True)
        .select(from_json("value", schema).alias("layer"))
        .select("layer.country.country_name", inline("layer.features"))
        .select("country_name", "properties.*", "geometry")
        .withColumnRenamed("NAME_1", "boundary_name")
    )


def _build_feature_collection_schema(properties_schema: StructType) -> StructType:
    return columns(
        features=ArrayType(columns(properties=properties_schema, geometry=TEXT))
    )


def _parse_documents(documents: DataFrame, pattern: str) -> DataFrame:
    # from_json returns partial results for truncated JSON and ignores anything after the first
    # value. `[<content>,0]` is a two-element array only if content is exactly one complete value.
    wrapped_length = json_array_length(concat(lit("["), "content", lit(",0]")))
    is_complete = wrapped_length.eqNullSafe(2) & col("content").rlike(r"\A\s*\{")
    collection = from_json(
        "content",
        _build_feature_collection_schema(PROPERTIES),
        {"allowSingleQuotes": "false"},
    )
    return documents.withColumns(
        {"iso3": regexp_extract("file_name", pattern, 1), "complete": is_complete}
    ).withColumn(
        "features", when(col("complete") & (col("iso3") != ""), collection.features)
    )


def _parse_coordinates(array_type: str) -> Column:
    return from_json("geometry", f"coordinates {array_type}")["coordinates"]
