"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from termatlas.llm import queries, simhash
from termatlas.llm.golay import GolayCode
from termatlas.llm.tables import read_table
from termatlas.operators.linking import build_star_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records


def reference_fingerprint(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_fingerprints_within_hamming_distance_three_share_a_key():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    code, rng = GolayCode(), random.Random(1)
    for fingerprint in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))):
        keys, row_indices = code.keys(
            (np.array(flip_masks, np.uint64) ^ np.uint64(fingerprint)).view(np.int64)
        )
        assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
            flip_masks
        )


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = GolayCode().keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 10_000)
    )
    assert len(keys) < 50 * 10_000
    assert len(keys) - len(np.unique(keys)) < 30


def test_star_edges_point_to_smallest_node_in_component():
    chain = np.random.default_rng(1).permutation(500)
    nodes, roots = build_star_edges(
        np.append(chain[1:], 900), np.append(chain[:-1], 700)
    )
    assert dict(zip(nodes, roots)) == {**dict.fromkeys(range(1, 500), 0), 900: 700}


@pytest.mark.parametrize(
    ("bucket_size", "max_distance"), [(simhash.BUCKET_SIZE, 2), (150, 3)]
)
def test_densely_clustered_fingerprints_match_reference_components(
    spark, bucket_size, max_distance
):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(63)
    bit_flips = (
        [1 << b for b in rng.sample(range(63), rng.randint(2, 4))] for _ in range(1200)
    )
    fingerprints = sorted({base_fingerprint ^ sum(bits) for bits in bit_flips})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, max_distance, bucket_size
    ).toArrow()
    roots = dict(
        zip(*build_star_edges(edges["node"].to_numpy(), edges["other"].to_numpy()))
    )
    expected = [
        fingerprints[root_index]
        for root_index in reference_components(fingerprints, max_distance)
    ]
    assert 1 < len(set(expected)) < len(fingerprints)
    assert [roots.get(value, value) for value in fingerprints] == expected


def test_sample_corpus_matches_reference(spark, medium_data):
    docs = records(read_table(spark, medium_data, "documents").orderBy("doc_id"))
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root_index]["doc_id"])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, reference_components(fingerprints)
        )
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_data), expected)


def test_groups_match_reference_on_edge_case_and_long_texts(spark):
    long_text = generate_text(1, 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        f"{long_text} more",
        "one tie in half",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    groups_df = simhash.find_near_duplicate_groups(
        with_clashing_columns(create_documents_df(spark, texts))
    )
    assert_same_rows(
        groups_df,
        list(
            zip(
                range(len(texts)),
                signed_fingerprints,
                reference_components(fingerprints),
            )
        ),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 300) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a.upper()),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(7, None), (8, ""), (3, text_d)]
    ids, texts = zip(*rows)
    docs_df = with_clashing_columns(create_documents_df(spark, texts, ids))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (7, None), (3, text_d)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        simhash.link_fingerprints(spark.range(1).toDF("fingerprint"), max_distance=4)
