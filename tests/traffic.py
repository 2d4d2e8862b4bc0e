"""Helpers for measuring how much data a job shuffles and materializes."""

from contextlib import contextmanager
from dataclasses import dataclass, field
from unittest.mock import patch

from termatlas.sources import files


@dataclass
class ShuffleMetrics:
    """Row count and column names per shuffle, plus total materialized rows and shuffled bytes."""

    shuffles: list[tuple[int, set[str]]] = field(default_factory=list)
    stored: int = 0
    shuffled_bytes: int = 0

    def run(self, df):
        """Collect `df`, record its shuffle metrics and return the rows."""
        rows = df.collect()
        self._add(df._jdf.queryExecution().executedPlan())
        return rows

    def shuffled(self, *column_names):
        """Return the total row count of the shuffles that include all the given columns."""
        return sum(
            row_count
            for row_count, columns in self.shuffles
            if columns.issuperset(column_names)
        )

    def _add(self, node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            self._add(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            self._add(node.plan())
        elif node_type == "ShuffleExchangeExec":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            self.shuffles.append((row_count, set(node.schema().fieldNames())))
            self.shuffled_bytes += node.metrics().apply("shuffleBytesWritten").value()
        for child_index in range(node.children().size()):
            self._add(node.children().apply(child_index))


@contextmanager
def traffic():
    """Record shuffle metrics and row counts for every DataFrame materialized within the block."""
    metrics = ShuffleMetrics()
    original_read_back = files.read_back

    def spy_read_back(df, folder):
        metrics.stored += len(metrics.run(df))
        return original_read_back(df, folder)

    with patch.object(files, "read_back", spy_read_back):
        yield metrics
