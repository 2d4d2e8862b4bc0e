"""Link vectors by cosine similarity using random-hyperplane LSH (Charikar, 2002).

Vectors are bucketed in several hash tables. Large buckets are compared tile by tile across many
tasks, and each tile emits only enough edges to preserve its connected components. Vectors are
quantized to int8 before being shuffled to their buckets. The angular quantization error is bounded,
so few pairs are ambiguous, and those are verified against the original vectors.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from termatlas.operators.filters import is_finite
from termatlas.operators.joins import join_on, lookup_join, estimate_num_partitions
from termatlas.operators.linking import build_star_edges
from termatlas.scratch import materialize

# Probability of comparing a pair exactly at the threshold. Recall is higher for closer pairs.
RECALL = 0.95
TILE_ROWS = 1024
# Buckets are split into parts of this many tiles, and each pair of parts is compared in one task.
_TILES_PER_PART = 16
_ROW_PAIRS_SCHEMA = "row bigint, other_row bigint, sure boolean"


def link_directions(
    vectors: DataFrame, min_cosine: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges connecting `node`s whose `vector`s have cosine similarity >= `min_cosine`.

    Vectors that are null, zero, non-finite or not of the most common dimension are ignored.
    """
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    row_id = monotonically_increasing_id().alias("row")
    vectors = materialize(vectors.filter(is_valid).select(row_id, "node", "vector"))
    count, dim = vectors.agg(F.count("*"), mode(size("vector"), True)).first()
    if not count:
        return vectors.selectExpr("node", "node AS other")

    num_bits = max(1, math.ceil(math.log2(2 * count / tile_rows)))
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** num_bits
    num_tables = math.ceil(math.log(1 - RECALL) / math.log(1 - collision_prob))
    hyperplanes = np.random.default_rng(0).normal(size=(dim, num_tables * num_bits))

    def hash_and_quantize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vecs = _normalize_vectors(
                batch["vector"].flatten().to_numpy().reshape(-1, dim)
            )
            sign_bits = (unit_vecs @ hyperplanes > 0).reshape(-1, num_tables, num_bits)
            buckets = (
                sign_bits @ (1 << np.arange(num_bits))
                | np.arange(num_tables) << num_bits
            )
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * num_tables, buckets.ravel()
            )
            codes = np.rint(
                127 * unit_vecs / abs(unit_vecs).max(axis=1, keepdims=True)
            ).astype(np.int8)
            angle_error = 2 * np.arcsin(
                np.linalg.norm(unit_vecs - _normalize_vectors(codes), axis=1) / 2
            )
            columns = [
                batch["row"],
                pa.array(map(bytes, codes), pa.binary()),
                angle_error,
                bucket_lists,
            ]
            yield pa.record_batch(columns, ["row", "code", "turn", "buckets"])

    valid_vectors = vectors.filter(size("vector") == dim)
    hashed = materialize(
        valid_vectors.mapInArrow(
            hash_and_quantize,
            "row bigint, code binary, turn double, buckets array<bigint>",
        )
    )
    max_angle = math.acos(min_cosine)
    margin = 2 * hashed.agg(F.max("turn")).first()[0] + 1e-6
    candidate_threshold = math.cos(min(max_angle + margin, math.pi))
    match_threshold = math.cos(max_angle - margin) if max_angle > margin else math.inf

    num_partitions = estimate_num_partitions(hashed, count * num_tables)
    bucket = explode("buckets").alias("bucket")
    num_parts = ceil(F.count("*") / (_TILES_PER_PART * tile_rows)).alias("parts")
    large_buckets = materialize(
        hashed.select(bucket).groupBy("bucket").agg(num_parts).filter("parts > 1")
    )
    part = pmod(xxhash64("row"), col("parts"))
    other_part = col("other")
    comparison_groups = (
        hashed.select("row", "code", "buckets")
        .repartition(num_partitions, "row")
        .select("row", "code", bucket)
        .transform(lookup_join, large_buckets, ["bucket"])
        .fillna({"parts": 1})
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn(
            "meeting",
            least(part, other_part) * col("parts") + greatest(part, other_part),
        )
        .select("bucket", "meeting", "row", "code")
        .repartition(num_partitions, "bucket", "meeting")
        .groupBy("bucket", "meeting")
    )
    pairs = comparison_groups.applyInArrow(
        lambda group: _find_candidate_pairs(
            group, candidate_threshold, match_threshold, tile_rows
        ),
        _ROW_PAIRS_SCHEMA,
    )
    cosine = _dot("vector", "its") / sqrt(_dot("vector", "vector") * _dot("its", "its"))
    return (
        join_on(pairs.distinct(), vectors, ["row"])
        .withColumn("vector", when(~col("sure"), col("vector")))
        .transform(join_on, vectors.toDF("other_row", "other", "its"), ["other_row"])
        .filter((col("node") != col("other")) & (col("sure") | (cosine >= min_cosine)))
        .select("node", "other")
    )


def _find_candidate_pairs(
    group: pa.Table, candidate_threshold: float, match_threshold: float, tile_rows: int
) -> pa.Table:
    """Return `sure` pairs spanning each component, plus candidate pairs between components.

    Pairs with a cosine of at least `match_threshold` define the components. Candidate pairs only
    need to reach `candidate_threshold`.
    """
    # Sort so that the same group produces the same pairs in every hash table.
    group = group.sort_by("row")
    row_ids = group["row"].to_numpy()
    codes = b"".join(group["code"].to_numpy())
    unit_vecs = _normalize_vectors(
        np.frombuffer(codes, np.int8).reshape(len(group), -1)
    )
    root, candidates = np.arange(len(group)), []
    for i, j in combinations_with_replacement(range(0, len(group), tile_rows), 2):
        cosines = unit_vecs[i : i + tile_rows] @ unit_vecs[j : j + tile_rows].T
        indices = np.flatnonzero(cosines >= candidate_threshold)
        edges = np.add(np.divmod(indices, cosines.shape[1]), [[i], [j]])
        old_roots, new_roots = build_star_edges(
            *root[edges[:, cosines.flat[indices] >= match_threshold]]
        )
        root[old_roots] = new_roots
        root = root[root]
        candidates.append(
            edges[:, (edges[0] < edges[1]) & (root[edges[0]] != root[edges[1]])]
        )
    edges = np.hstack(candidates)
    non_roots = np.flatnonzero(root != np.arange(len(group)))
    pairs = row_ids[
        np.hstack(
            [[non_roots, root[non_roots]], edges[:, root[edges[0]] != root[edges[1]]]]
        )
    ]
    confirmed = np.arange(pairs.shape[1]) < len(non_roots)
    return pa.table(
        {"row": pairs.min(axis=0), "other_row": pairs.max(axis=0), "sure": confirmed}
    )


def _normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(a: str, b: str) -> Column:
    products = zip_with(a, b, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
