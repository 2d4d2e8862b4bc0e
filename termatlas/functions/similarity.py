"""Text similarity. The two Python functions here only ever see distinct names, never facts.

Name similarity is the gestalt ratio of Ratcliff and Metzener (1988): twice the characters in
recursively found longest common substrings, divided by the summed lengths. It is not symmetric,
and the name from the data always comes first.
"""

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    lit,
    pandas_udf,
    regexp_extract_all,
    zip_with,
)


def name_similarity(data_name: Column, other: Column) -> Column:
    """The gestalt ratio of two non-null names, from 0 to 1."""

    @pandas_udf("double")
    def ratio(names: pd.Series, others: pd.Series) -> pd.Series:
        pairs = zip(names, others)
        return pd.Series(
            [SequenceMatcher(None, a, b, autojunk=False).ratio() for a, b in pairs]
        )

    # This keeps the optimizer from calling Python once for a filter and again for the value.
    return ratio.asNondeterministic()(data_name, other)


def find_best_match(data_name: Column, choices: Column) -> Column:
    """The `best_match` for a name among non-empty `choices`, and its `similarity`.

    Ties go to the first choice. Choices that cannot beat the best so far are not scored.
    """

    def pick(name: str, candidates: list[str]) -> tuple[str, float]:
        best, highest = None, -1.0
        for candidate in candidates:
            matcher = SequenceMatcher(None, name, candidate, autojunk=False)
            if matcher.quick_ratio() > highest and (ratio := matcher.ratio()) > highest:
                best, highest = candidate, ratio
        return best, highest

    @pandas_udf("best_match string, similarity double")
    def pick_all(names: pd.Series, candidates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(pick, names, candidates), columns=["best_match", "similarity"]
        )

    return pick_all.asNondeterministic()(data_name, choices)


def ngrams(text: Column, n: int) -> Column:
    """Every run of `n` consecutive code points in `text`, in order and with repeats."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1)


def common_prefix_length(a: Column, b: Column) -> Column:
    """How many code points two texts have in common from their start."""
    same = zip_with(ngrams(a, 1), ngrams(b, 1), lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(same, False), False).cast("int") - 1
