"""Column expressions for chart ranks, where 1 is the best rank."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    lit,
    shiftleft,
    shiftright,
    unix_date,
    when,
)

TOP_RANKS = 5
CHART_DEPTH = 25

# Date ordinals for years 1 to 9999, where 0001-01-01 is day 1, fit in 22 bits.
_DAY_BITS = 22
_DAYS_BEFORE_1970 = 719_163


def popularity_pct(rank: Column) -> Column:
    """Convert a rank to a popularity bar percentage: 100 for rank 1, down to 20 for rank 5."""
    return (TOP_RANKS + 1 - rank) * (100 // TOP_RANKS)


def encode_rank_week(rank: Column, week: Column) -> Column:
    """Pack rank and week into a sort key that increases with better rank, then with later week.

    The maximum key gives a term's best rank and its latest week at that rank; null weeks sort
    lowest. Unlike the maximum of a struct, Spark computes it with a hash aggregate and no sort.
    """
    day_ordinal = coalesce(unix_date(week) + _DAYS_BEFORE_1970, lit(0))
    return shiftleft(-rank.cast("long"), _DAY_BITS) + day_ordinal


def decode_rank(encoded: Column) -> Column:
    """Extract the rank from an `encode_rank_week` value."""
    return (-shiftright(encoded, _DAY_BITS)).cast("int")


def decode_week(encoded: Column) -> Column:
    """Extract the week from an `encode_rank_week` value."""
    day_ordinal = encoded.bitwiseAND(2**_DAY_BITS - 1).cast("int")
    return when(day_ordinal > 0, date_from_unix_date(day_ordinal - _DAYS_BEFORE_1970))
