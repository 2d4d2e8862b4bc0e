"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized and replaces the previous one, so query plans stay short and losing
an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from termatlas.operators.joins import join_on
from termatlas.scratch import materialize, release

MAX_ITERATIONS = 64


class ConvergenceError(RuntimeError):
    """Raised instead of returning a partial result when a job reaches its iteration limit."""


def connected_components(
    edges: DataFrame, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` is a two-column undirected edge list. Large-star and small-star steps (Kiveris et al.,
    2014) rewire the edges until each component is a star. A node's neighbours are aggregated to
    their minimum and never collected, so high-degree nodes are not a bottleneck.
    """
    cols = edges.columns
    oriented = edges.select(greatest(*cols).alias("high"), least(*cols).alias("low"))
    current = materialize(oriented.filter(col("high") != col("low")))
    for _ in range(max_passes):
        previous = current
        current = materialize(_small_star(_large_star(current)))
        release(previous)
        if current.filter("moved").isEmpty():
            return current.select(col("high").alias("node"), col("low").alias("root"))
    raise ConvergenceError(f"Components were still merging after {max_passes} passes")


def resolve_pointers(
    pointers: DataFrame, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Follow each `node`'s single `target` transitively, returning `root`, `hops` and `circular`.

    A path ends at a node with no pointer or with a self-loop. If it enters a cycle, `root` is the
    cycle's smallest node and `hops` is null. Pointer jumping doubles the lookahead each iteration.
    """
    node, target = col("node"), col("target")
    paths = materialize(
        pointers.select(
            "node",
            "target",
            (node != target).cast("long").alias("hops"),
            (node == target).alias("ended"),
            target.alias("smallest"),
            lit(None).cast(pointers.schema["target"].dataType).alias("smallest_ahead"),
        )
    )
    for _ in range(max_passes):
        previous = paths
        paths = materialize(_jump_pointers(paths))
        release(previous)
        if paths.filter("changed").isEmpty():
            has_ended = col("ended")
            return paths.select(
                "node",
                when(has_ended, target).otherwise(col("smallest_ahead")).alias("root"),
                when(has_ended, col("hops").cast("int")).alias("hops"),
                (~has_ended).alias("circular"),
            )
    raise ConvergenceError(f"Paths were still open after {max_passes} passes")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_on(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to their minimum, and deduplicate the edges."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_rewired = col("low") != col("smallest")
    return (
        join_on(edges, min_neighbours, ["high"])
        .groupBy(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("smallest").alias("low"),
        )
        .agg(bool_or(is_rewired | col("moved")).alias("moved"))
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its target.

    `smallest` is the minimum over the path, and `smallest_ahead` the minimum over the new segment.
    Once no more paths terminate and no `smallest_ahead` changes, all later segments of an
    unresolved path share the same minimum, which is the minimum of its cycle.
    """
    next_paths = paths.filter(isnotnull("node")).select(
        col("node").alias("via"),
        struct("target", "hops", "ended", "smallest").alias("next"),
    )
    is_unresolved = ~col("ended")
    has_next = isnotnull("next")
    has_ended = coalesce("next.ended", lit(True))
    min_unchanged = col("next.smallest").eqNullSafe(col("smallest_ahead"))
    keyed_paths = paths.withColumn("via", when(is_unresolved, col("target")))
    return join_on(keyed_paths, next_paths, ["via"], "left").select(
        "node",
        coalesce("next.target", "target").alias("target"),
        (col("hops") + when(has_next, col("next.hops")).otherwise(0)).alias("hops"),
        has_ended.alias("ended"),
        least("smallest", "next.smallest").alias("smallest"),
        col("next.smallest").alias("smallest_ahead"),
        (is_unresolved & (has_ended | ~min_unchanged)).alias("changed"),
    )
