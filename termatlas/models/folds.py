"""Cross-fitting folds grouped by term, so no row is scored by a model trained on its term."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod

FOLDS = 4


def term_fold(num_folds: int = FOLDS) -> Column:
    """Hash `term` to a zero-based fold index. Null and empty terms share a fold."""
    return pmod(F.hash(coalesce("term", lit(""))), lit(num_folds))
