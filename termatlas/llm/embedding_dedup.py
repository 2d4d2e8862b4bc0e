"""Near-duplicate embedding detection using an inverted file with product quantisation (IVF-PQ).

Each distinct vector is assigned to one inverted list and probes every list whose boundary is
within half the link radius, with no cap on the number of probes. For any linked pair, at least
one vector therefore probes the other's list. Within a list, distances to the members' PQ codes
come from lookup tables, and candidates are reranked by exact cosine similarity. A member is pruned
only if it is out of range even allowing for its quantisation error, so no link is missed.

Each list is searched in tiles of bounded size. A tile emits link counts and a spanning forest
instead of all pairs, so a large near-duplicate cluster is split across tasks and shuffles little
data. Lists are searched in rounds, so shuffle files exist for only a few probes at a time.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from termatlas.llm.batches import (
    flatten,
    lengths_to_offsets,
    broadcast_model,
    to_binary_array,
)
from termatlas.llm.quantizer import SUBSPACE_WIDTH, Quantizer
from termatlas.operators.joins import join_on, spread
from termatlas.operators.linking import label_components, build_star_edges
from termatlas.scratch import (
    materialize,
    release,
    short_lived_shuffles,
    temporary_steps,
)

MIN_COSINE = 0.95
# Approximate cap on vector components in the training sample, and maximum number of inverted lists.
SAMPLE_VALUES = 2**22
MAX_LISTS = 2**13
# Approximate cap on members per tile, and likewise on query vectors. Smaller tiles use less
# memory, but each vector in a large list is then shuffled to more tiles.
TILE_ROWS = 2**14
# Number of vectors on each side of a pairwise comparison block within a tile.
BLOCK_ROWS = 2**10
# Average number of probes per vector processed in one round.
PROBES_PER_ROUND = 2

_EDGE_SCHEMA = "node bigint, other bigint, links bigint"
# Allows for rounding error in the single-precision lookup tables.
_TOLERANCE = 1e-2
# Approximate number of (vector, list) pairs evaluated at a time when selecting probes.
_PROBE_BATCH_SIZE = 2**20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    sample_values: int = SAMPLE_VALUES,
    max_lists: int = MAX_LISTS,
    tile_rows: int = TILE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (smallest connected id) and `kept` for each row.

    All pairs above `min_cosine` are linked and none below it; pairs exactly at the threshold may
    be. An `embedding` that is null, empty or all zeros, or contains a null or non-finite value, has
    no links, and vectors of different dimensions are never linked. Repeated rows count as
    duplicates of each other and are all returned. `kept` is false for rows with a null id. Other
    columns are ignored, and empty input produces empty output.
    """
    spark = embeddings.sparkSession
    vector = col("embedding")
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    hashed = embeddings.select(
        "vec_id", vector, when(_is_valid_vector(vector), digest).alias("digest")
    )

    with short_lived_shuffles(spark), temporary_steps() as persist_result:
        distinct_vectors = materialize(
            hashed.filter(isnotnull("digest"))
            .groupBy("digest", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        nodes = materialize(distinct_vectors.drop("embedding"))
        num_vectors, max_dim = distinct_vectors.agg(
            count("*"), F.max(F.size(vector))
        ).first()
        if num_vectors:
            dim = math.ceil(max_dim / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
            sample = _normalize_vectors(
                _sample_vectors(
                    distinct_vectors, num_vectors, sample_values // dim + 1
                ),
                dim,
            )
            num_lists = min(math.isqrt(num_vectors), max_lists)
            load = broadcast_model(spark, Quantizer.fit(sample, num_lists))
            index = materialize(_build_index(distinct_vectors, load, min_cosine))
            release(distinct_vectors)
            tiles = _assign_tiles(index, tile_rows)
            (avg_probes,) = index.agg(avg(F.size("probes"))).first()
            num_rounds = math.ceil(avg_probes / PROBES_PER_ROUND)
            round_tiles = (
                tiles.filter(col("list") % num_rounds == i) for i in range(num_rounds)
            )
            round_edges = (
                materialize(_search_tiles(df, load, min_cosine, block_rows))
                for df in round_tiles
            )
            edges = reduce(DataFrame.union, round_edges)
        else:
            edges = spark.createDataFrame([], _EDGE_SCHEMA)

        components = label_components(nodes, edges.filter("node != other"), "first_id")
        node_stats = components.join(edges.groupBy("node").sum("links"), "node", "left")
        component_id = coalesce("leader", "vec_id")
        n_links = coalesce("sum(links)", lit(0)) + coalesce("copies", lit(1)) - 1
        return persist_result(
            join_on(hashed.drop("embedding"), node_stats, ["digest"], "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return all_finite & exists(vector, lambda value: value != 0)


def _sample_vectors(
    distinct_vectors: DataFrame, num_vectors: int, max_samples: int
) -> pa.Array:
    """Sample up to `max_samples` vectors, selecting by digest so the sample is deterministic."""
    hash_bucket = pmod("digest.low", lit(num_vectors))
    sample = (
        distinct_vectors.filter(hash_bucket < max_samples + 100)
        .orderBy("digest")
        .limit(max_samples)
    )
    return sample.select("embedding").toArrow()["embedding"].combine_chunks()


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return a float64 matrix of the vectors, scaled to unit length and zero-padded to `dim`."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    matrix /= abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _link_radius(min_cosine: float) -> float:
    """Return the maximum Euclidean distance between two linked unit vectors."""
    return math.sqrt(max(0.0, 2 - 2 * min_cosine))


def _build_index(
    distinct_vectors: DataFrame, load: Callable[[], Quantizer], min_cosine: float
) -> DataFrame:
    """Add each vector's assigned list (`home`), `probes`, PQ `codes` and quantisation `error`."""
    vectors = distinct_vectors.select("node", "copies", "embedding")
    radius = _link_radius(min_cosine)
    output_columns = [*vectors.columns, "home", "probes", "codes", "error"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = load()
        num_lists, dim = quantizer.centres.shape
        chunk_size = _PROBE_BATCH_SIZE // num_lists + 1
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            unit_vectors = _normalize_vectors(chunk["embedding"], dim)
            assigned_lists, codes, errors = quantizer.encode(unit_vectors)
            probe_mask = quantizer.probes(unit_vectors, assigned_lists, radius)
            probed_lists = np.nonzero(probe_mask)[1].astype(np.int32)
            probes = pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)), probed_lists
            )
            row_offsets = np.arange(len(chunk) + 1)
            packed_codes = to_binary_array(
                codes.ravel(), row_offsets * codes.shape[1]
            ).cast(pa.binary())
            yield pa.record_batch(
                [*chunk.columns, assigned_lists, probes, packed_codes, errors],
                output_columns,
            )

    schema = f"{vectors.schema.toDDL()}, home int, probes array<int>, codes binary, error float"
    return vectors.mapInArrow(encode, schema)


def _assign_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each list into a tile grid, with query vectors as rows and members as columns."""
    probes = index.select("*", explode("probes").alias("list"))
    is_member = col("list") == col("home")
    # One row per list.
    grid_sizes = probes.groupBy("list").agg(
        ceil(count("*") / tile_rows).alias("rows"),
        ceil(count_if(is_member) / tile_rows).alias("columns"),
    )
    row, column = (pmod(xxhash64("node"), col(axis)) for axis in ("rows", "columns"))

    def map_axis(axis: str, tile_id_fn) -> Column:
        return transform(sequence(lit(0), col(axis) - 1), tile_id_fn)

    query_tiles = map_axis("columns", lambda i: row * col("columns") + i)
    member_tiles = map_axis("rows", lambda i: i * col("columns") + column)
    tiles = when(is_member, array_union(query_tiles, member_tiles)).otherwise(
        query_tiles
    )
    return (
        probes.join(broadcast(materialize(grid_sizes.filter("columns > 0"))), "list")
        .withColumn("tile", explode(tiles))
        .select(
            *index.drop("probes").columns,
            # Keeping `probes` on every row would make shuffle size quadratic in the probe count.
            when(is_member, col("probes")).alias("probes"),
            "list",
            "tile",
            (expr("tile div columns") == row).alias("is_probing"),
            (is_member & (col("tile") % col("columns") == column)).alias("is_member"),
        )
    )


def _search_tiles(
    tiles: DataFrame, load: Callable[[], Quantizer], min_cosine: float, block_rows: int
) -> DataFrame:
    """Return edges from `node` to `other`, plus self-loops holding each node's `links` per tile."""
    radius = _link_radius(min_cosine) + _TOLERANCE

    def search_tile(tile: pa.Table) -> pa.Table:
        tile, quantizer = tile.combine_chunks().to_batches()[0], load()
        list_id = tile["list"][0].as_py()
        dim = quantizer.centres.shape[1]
        nodes, copy_counts, errors = (
            tile[name].to_numpy() for name in ("node", "copies", "error")
        )
        lengths = tile["embedding"].value_lengths().to_numpy()
        vectors = _normalize_vectors(tile["embedding"], dim)
        assigned_lists = tile["home"].to_numpy()
        codes = flatten(tile["codes"])[0].reshape(len(tile), -1)
        queries = np.flatnonzero(tile["is_probing"])
        members = np.flatnonzero(tile["is_member"])

        def find_pairs(
            queries: np.ndarray, members: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            approx_distances = quantizer.distances(
                vectors[queries], list_id, codes[members]
            )
            is_candidate = (approx_distances <= (radius + errors[members]) ** 2) & (
                queries[:, None] != members
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            queries = queries[row_mask]
            members = members[column_mask]
            is_similar = vectors[queries] @ vectors[members].T >= min_cosine
            rows, columns = np.nonzero(
                is_candidate[row_mask][:, column_mask] & is_similar
            )
            src, dst = queries[rows], members[columns]

            # Deduplicate pairs found twice because both vectors probe each other's lists.
            probes = tile["probes"].take(members)
            probe_mask = np.zeros((len(members), len(quantizer.centres)), bool)
            probe_mask[
                probes.value_parent_indices().to_numpy(), probes.flatten().to_numpy()
            ] = True
            is_mutual = probe_mask[columns, assigned_lists[src]]
            pair_mask = (lengths[src] == lengths[dst]) & (
                ~is_mutual | (nodes[src] < nodes[dst])
            )
            return src[pair_mask], dst[pair_mask]

        link_counts = np.zeros(len(tile))
        forests = [np.empty((2, 0), np.int64)]
        for block in product(
            _split_blocks(queries, block_rows), _split_blocks(members, block_rows)
        ):
            src, dst = find_pairs(*block)
            link_counts += np.bincount(src, copy_counts[dst], len(tile))
            link_counts += np.bincount(dst, copy_counts[src], len(tile))
            forests.append(build_star_edges(src, dst))

        linked_rows, (leaves, roots) = np.flatnonzero(link_counts), build_star_edges(
            *np.hstack(forests)
        )
        return pa.table(
            {
                "node": nodes[np.concatenate([linked_rows, leaves])],
                "other": nodes[np.concatenate([linked_rows, roots])],
                "links": np.concatenate(
                    [link_counts[linked_rows], np.zeros(len(leaves))]
                ).astype(np.int64),
            }
        )

    return (
        spread(tiles, "list", "tile")
        .groupBy("list", "tile")
        .applyInArrow(search_tile, _EDGE_SCHEMA)
    )


def _split_blocks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]
