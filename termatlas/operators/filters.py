"""Row filters built from simple predicates so that they can be pushed down to the scan."""

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termatlas.functions.dates import parse_date
from termatlas.functions.names import match_key
from termatlas.functions.ranks import TOP_RANKS


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def is_finite(value: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def filter_rank_band(df: DataFrame, best: int = 1, worst: int = TOP_RANKS) -> DataFrame:
    """Keep rows ranked between `best` and `worst`, inclusive."""
    return df.filter(col("rank").between(best, worst))


def filter_rank_one(df: DataFrame) -> DataFrame:
    """Keep rows with rank 1."""
    return df.filter(col("rank") == 1)


def filter_term(df: DataFrame, final_term: str) -> DataFrame:
    """Keep rows for the given term group."""
    return df.filter(col("final_term") == final_term)


def filter_weeks(df: DataFrame, weeks: Sequence[datetime.date]) -> DataFrame:
    """Keep rows for the given weeks. The `week` column may be a date or an unparsed string."""
    is_string = dict(df.dtypes)["week"] == "string"
    week = parse_date(col("week")) if is_string else col("week")
    return df.filter(week.isin(list(weeks)))


def filter_country_weeks(
    df: DataFrame, country_name: str, weeks: Sequence[datetime.date] | None = None
) -> DataFrame:
    """Filter by country and optionally by week. If `weeks` is None, undated rows are also kept."""
    country_df = df.filter(col("country_name") == country_name)
    return country_df if weeks is None else filter_weeks(country_df, weeks)


def filter_region(df: DataFrame, region: str | None = None) -> DataFrame:
    """Keep rows whose `region_name_norm` equals the match key of `region`, or all rows if None."""
    if region is None:
        return df
    (key,) = (
        df.sparkSession.range(1, numPartitions=1).select(match_key(lit(region))).first()
    )
    return df.filter(col("region_name_norm") == key)
