"""Tests that jobs limit shuffle and storage volume without changing their results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import broadcast, col, sha2, spark_partition_id

from termatlas import scratch
from termatlas.models import segments
from termatlas.operators import joins, selections, slices, star
from termatlas.operators.directions import link_directions
from termatlas.operators.term_groups import (
    SpellingGraph,
    cluster_terms,
    compute_group_reach,
)
from termatlas.operators.word_clouds import compute_phrase_frequencies
from termatlas.plans import incremental, load, reconcile
from termatlas.schemas import (
    LONG,
    REGION_ALIASES,
    STOP_WORDS,
    TERM_GROUPS,
    TEXT,
    columns,
)
from termatlas.sources import extracts
from termatlas.sources.warehouse import Warehouse
from termatlas.streaming.ingest import DistinctFacts
from tests import brute_force
from tests.support import assert_same_rows, create_df, make_observation, records
from tests.traffic import traffic


def observations(spark, count=3000):
    """Generate distinct facts spanning 20 terms, 5 regions and 10 weeks."""
    rows = [
        make_observation(
            region_name=f"place {n % 5}",
            term=f"term {n % 20}",
            translate=f"wording {n % 20}",
            week=f"2025-03-{10 + n // 7 % 10}",
            score=float(n),
        )
        for n in range(count)
    ]
    return scratch.materialize(create_df(spark, rows))


def test_selected_term_stats_avoid_shuffling_facts_per_cell(spark, settings):
    facts = scratch.materialize(
        slices.build_ranked_facts(
            observations(spark), create_df(spark, [], REGION_ALIASES)
        )
    )
    cells = [
        ("place1", "2025-03-10"),
        (None, "2025-03-11"),
        (None, selections.ALL_WEEKS),
    ]
    cells += [(f"elsewhere{n}", "2025-03-10") for n in range(200)]
    cells_df = spark.createDataFrame(
        [(n, "Arland", *cell, True) for n, cell in enumerate(cells)],
        ["slice_id", *selections.CELL_KEYS, "translated"],
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    with traffic() as metrics:
        stats = metrics.run(
            selections.compute_selected_term_stats(facts, cells_df, ["slice_id"])
        )
    assert [sum(row["count"] for row in stats if row[0] == n) for n in range(3)] == [
        86,
        301,
        3000,
    ]
    assert metrics.shuffled() < 1500


def generate_templated_texts(count):
    """Generate synthetic texts from a few shared templates, including some very short texts."""
    rng = random.Random(5)
    templates = "when is the {} marathon", "{} forecast today", "{}"
    names = ("".join(rng.choices("abcdeF", k=rng.randint(2, 7))) for _ in range(count))
    return sorted({rng.choice(templates).format(name) for name in names})


def create_translations_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], columns(translate=TEXT))


def test_cluster_membership_does_not_shuffle_text(spark, no_broadcast):
    texts = generate_templated_texts(150)
    graph = SpellingGraph.of(create_translations_df(spark, texts), 3, 5, crowd=10)
    with traffic() as metrics:
        members = scratch.materialize(graph.members(3, 5))
    assert (
        metrics.shuffled("text") == metrics.shuffled("name") == 0 < metrics.shuffled()
    )
    assert_same_rows(graph.spelled_out(members), brute_force.dbscan(texts, 3, 5))


def test_bucket_shuffle_excludes_vectors_and_similarity_threshold_is_exact(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.normal(size=(300, 32, 2))).Q
    cosines = np.where(np.arange(300) % 2, 0.90001, 0.89999)[:, None]
    rotated = planes[..., 0] * cosines + planes[..., 1] * np.sqrt(1 - cosines**2)
    vectors = np.vstack([planes[..., 0], rotated]).tolist()
    df = spark.createDataFrame(
        list(enumerate(vectors)), "node long, vector array<float>"
    )
    with traffic() as metrics:
        edges = {
            tuple(sorted(edge)) for edge in metrics.run(link_directions(df, 0.9, 16))
        }
    assert edges <= {(n, n + 300) for n in range(1, 300, 2)} and len(edges) > 135
    assert metrics.shuffled("vector", "bucket") == 0


def test_tiled_bucket_stays_connected(spark):
    vectors = (1 + np.random.default_rng(3).normal(0, 0.01, (100, 8))).tolist()
    df = spark.createDataFrame(
        list(enumerate(vectors)), "node long, vector array<float>"
    )
    edges, reachable = link_directions(df, 0.99, tile_rows=2).collect(), {0}
    for _ in vectors:
        reachable |= {
            node for edge in edges if reachable.intersection(edge) for node in edge
        }
    assert len(reachable) == 100


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_ranked_facts_are_clustered_by_region_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100, raising=False)
    facts = slices.build_ranked_facts(
        observations(spark), create_df(spark, [], REGION_ALIASES)
    )
    assert max(count_rows_per_partition(facts)) < 200
    assert facts.select("region_name", spark_partition_id()).distinct().count() < 30 + 5


def generate_word_cloud_terms(spark):
    """Generate synthetic terms for two small slices and one large slice with a null key."""
    rng = random.Random(6)
    words = [
        "World Cup",
        "world cups",
        "the",
        "NASA's",
        "nasa",
        "2025",
        "new york times",
        "Été",
    ]
    rows = [
        (place, " ".join(rng.choices(words, k=4)), rng.randint(1, 9))
        for place in ["a"] * 50 + ["b"] * 3 + [None] * 250
    ]
    stats = create_df(spark, rows, columns(place=TEXT, display_term=TEXT, count=LONG))
    return stats, ["place"], create_df(spark, [("the",)], STOP_WORDS)


def test_word_cloud_shuffles_terms_instead_of_tokens(spark):
    with traffic() as metrics:
        assert metrics.run(
            compute_phrase_frequencies(*generate_word_cloud_terms(spark))
        )
    assert metrics.shuffled() + metrics.stored < 3 * 303


def test_word_cloud_is_unchanged_when_slice_exceeds_task_limit(spark):
    distributed_df = compute_phrase_frequencies(
        *generate_word_cloud_terms(spark), max_words=6, task_terms=10
    )
    assert_same_rows(
        distributed_df,
        compute_phrase_frequencies(*generate_word_cloud_terms(spark), max_words=6),
    )


def create_empty_lookups(spark):
    return create_df(spark, [], REGION_ALIASES), create_df(spark, [], TERM_GROUPS)


def test_facts_are_staged_without_extra_shuffle(spark, tmp_path, monkeypatch):
    facts = star.fact_trends(observations(spark))
    warehouse = Warehouse(spark, tmp_path, "staging")
    load_id = warehouse.begin_load()
    writer_cls = type(facts.write)
    with traffic() as metrics:
        monkeypatch.setattr(
            writer_cls, "insertInto", lambda self, _: metrics.run(self._df)
        )
        warehouse.stage(load_id, "trends", facts)
    assert metrics.shuffled() == 0


def test_region_clustering_iterations_do_not_shuffle_text(spark, no_broadcast):
    facts = observations(spark).withColumn("region_name_norm", col("region_name"))
    with traffic() as metrics:
        assignments = records(segments.cluster_regions(facts, segments=2, max_starts=1))
    assert {row["segment"] for row in assignments} == {0, 1}
    assert [row["fact_rows"] for row in assignments] == [600] * 5
    assert sum("translate" in column_names for _, column_names in metrics.shuffles) <= 3


def test_multiline_csv_scan_shuffles_only_quoted_lines(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    long_term = "\n".join(f"line {n}" for n in range(500))
    unquoted_lines = "".join(f"term {n},1\n" for n in range(3000))
    (tmp_path / "a.csv").write_text(
        f'term,rank\n"a,\n\nb",2\n{unquoted_lines}"{long_term}",3\nlast,1\n'
    )
    with traffic() as metrics:
        df = extracts.scan_trends_csv(spark, str(tmp_path), multi_line=True)
    assert df.count() == 3003
    assert_same_rows(df.filter("rank > 1").select("term"), [("a,\n\nb",), (long_term,)])
    assert metrics.shuffled() < 1000


def test_reconciliation_shuffles_facts_once(spark):
    df = observations(spark)
    tables = load.build_star(df, *create_empty_lookups(spark)).tables
    with traffic() as metrics:
        report = reconcile.reconcile(df, df, tables)
    assert_same_rows(report, [("Arland", 3000, 3000, 0, 0, 0, 0, 0, 3000, 0)])
    assert metrics.shuffled() + metrics.stored < 1.2 * 3000


def generate_single_template_texts(spark):
    """Generate synthetic texts with a common prefix and suffix, in groups of three spellings."""
    name_expr = "concat(left(md5(string(id div 3)), 12), id % 3)"
    text_expr = (
        f"concat('when is the big ', {name_expr}, ' forecast today') AS translate"
    )
    return spark.range(900).selectExpr(text_expr, "'Arland' AS country_name")


def test_reclustering_does_not_materialize_bucket_entries(spark):
    df = generate_single_template_texts(spark)
    with traffic() as metrics:
        reach = metrics.run(compute_group_reach(df, cluster_terms(df)))
    assert [row["spellings"] for row in reach] == [3] * 300
    assert metrics.stored < 20 * 900


def test_term_group_join_does_not_shuffle_rows_with_frequent_translations(
    spark, settings
):
    mappings = [(f"wording {n}", f"group {n}") for n in range(1, 2000)]
    groups = create_df(
        spark, [*mappings, ("wording 1", "other"), (None, "blank")], TERM_GROUPS
    )
    rare_rows = [
        make_observation(translate=text) for text in (None, "wording 900", "unlisted")
    ]
    df = observations(spark).union(create_df(spark, rare_rows))
    aliases = create_empty_lookups(spark)[0]
    expected = load.build_wide_rows(df, aliases, groups).collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    with traffic() as metrics:
        assert_same_rows(
            metrics.run(load.build_wide_rows(df, aliases, groups)), expected
        )
    assert metrics.shuffled("score") < 300


def test_fact_load_writes_few_files_per_week(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "few_files")
    tables = load.load_star(
        observations(spark), *create_empty_lookups(spark), warehouse
    )
    assert star.star_join(tables).count() == 3000
    assert 10 <= len(list(tmp_path.glob("trends_loads/*/*/*.zstd.parquet"))) < 10 + 8


def test_batch_too_large_to_broadcast_shuffles_few_existing_facts(
    spark, tmp_path, settings
):
    rows = [make_observation(region_name=f"place {n}") for n in range(3100)]
    table = incremental.get_fact_table(spark, str(tmp_path / "facts"))
    incremental.append_new_facts(table, 1, create_df(spark, rows[:3000]))
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    with traffic() as metrics:
        new_facts = metrics.run(
            incremental.find_new_facts(table, create_df(spark, rows[2900:]))
        )
    assert sorted(row.region_name for row in new_facts) == [
        f"place {n}" for n in range(3000, 3100)
    ]
    assert metrics.shuffled() < 1500


def test_deduplication_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100, raising=False)
    partition_sizes = count_rows_per_partition(
        star.deduplicate_facts(observations(spark))
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 200


def test_large_first_batch_is_repartitioned_before_deduplication(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200, raising=False)
    df = observations(spark)
    table = incremental.get_fact_table(spark, str(tmp_path / "facts"))
    partition_sizes = count_rows_per_partition(
        incremental.find_new_facts(table, df.union(df))
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 200


def test_slice_term_stats_are_aggregated_in_one_shuffle(spark):
    facts = scratch.materialize(
        slices.build_ranked_facts(observations(spark), create_empty_lookups(spark)[0])
    )
    with traffic() as metrics:
        stats = metrics.run(slices.compute_slice_term_stats(facts))
    assert [row["count"] for row in stats] == [150] * 4 * 20
    assert len(metrics.shuffles) == 1


def test_spellings_are_counted_without_extra_shuffle(spark, no_broadcast):
    mappings = [
        ("wording 1", "a"),
        ("wording 1", "a"),
        ("wording 2", "a"),
        ("wording 2", "b"),
    ]
    groups = create_df(
        spark, [*mappings, ("wording 3", None), ("wording 3", "wording 3")], TERM_GROUPS
    )
    df = observations(spark).filter("translate RLIKE ' [1-4]$'")
    with traffic() as metrics:
        reach = metrics.run(compute_group_reach(df, groups).drop("country_name"))
    expected = [
        ("a", 450, 2),
        ("b", 150, 1),
        ("wording 3", 300, 1),
        ("wording 4", 150, 1),
    ]
    assert_same_rows(reach, expected)
    assert metrics.shuffled("final_term", "country_name", "translate") == 0


def test_isolated_spellings_are_materialized_only_once(spark):
    similar_texts = [
        "harbour",
        "harbours",
        "harbor",
        "Ferry",
        "ferry",
        "FERRY",
        "Tram",
        "tram",
    ]
    df = spark.range(1000).selectExpr("md5(string(id)) AS translate")
    df = df.union(create_translations_df(spark, similar_texts))
    with traffic() as metrics:
        assert_same_rows(
            metrics.run(cluster_terms(df)), brute_force.dbscan(similar_texts)
        )
    assert metrics.stored < 1.2 * 1000
    assert cluster_terms(df, min_points=1).filter("is_core").count() == 1008


def generate_recurring_term_facts(spark):
    """Generate 60,000 facts in one partition, each with a 128-byte term that recurs every 6,000 rows."""
    text = sha2((col("id") % 6000).cast("string"), 512)
    defaults_df = create_df(spark, [make_observation()])
    df = spark.range(60_000, numPartitions=1).crossJoin(broadcast(defaults_df))
    overrides = {"term": text, "translate": text, "score": col("id").cast("double")}
    return df.withColumns(overrides).select(*defaults_df.columns)


def test_term_group_join_on_rare_translations_shuffles_fewer_bytes_than_raw_text(
    spark, settings
):
    df = generate_recurring_term_facts(spark)
    groups = df.filter("score < 100").selectExpr(
        "translate", "'listed' AS normalized_term"
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    wide_df = load.build_wide_rows(df, create_empty_lookups(spark)[0], groups)
    with traffic() as metrics:
        labels = [row.final_term for row in metrics.run(wide_df)]
    assert (labels.count("listed"), len(labels)) == (1000, 60_000)
    assert metrics.shuffled_bytes < 64 * 60_000


def test_cluster_within_partitions_preserves_rows_across_many_chunks(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(joins, "_BUNCH_BYTES", 2000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    edge_cases = [
        make_observation(translate=text, score=None) for text in (None, "", "Été", None)
    ]
    df = observations(spark, 500).union(create_df(spark, edge_cases))
    assert_same_rows(joins.cluster_within_partitions(df, "translate"), df)


def test_deduplicating_large_input_shuffles_fewer_bytes_than_raw_text(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "termatlas.operators.ordering._BUNCH_FROM_ROWS", 1000, raising=False
    )
    with traffic() as metrics:
        facts = metrics.run(
            star.deduplicate_facts(generate_recurring_term_facts(spark))
        )
    assert sorted(row.score for row in facts) == list(range(60_000))
    assert metrics.shuffled_bytes < 64 * 60_000


def test_deduplication_avoids_skew_when_facts_differ_only_in_score(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    facts = star.deduplicate_facts(
        create_df(spark, [make_observation(score=n / 7) for n in range(2000)])
    )
    with traffic() as metrics:
        assert len(metrics.run(facts)) == metrics.shuffled() == 2000
    assert max(count_rows_per_partition(facts)) < 200


def test_equal_scores_are_deduplicated_regardless_of_representation(spark):
    scores = [-0.0, 0.0, None, float("nan"), float("inf"), 0.3, 0.1 + 0.2] * 2
    facts = star.deduplicate_facts(
        create_df(spark, [make_observation(score=score) for score in scores])
    )
    actual = sorted(str(row.score) for row in facts.collect())
    assert actual == ["0.0", "0.3", "0.30000000000000004", "None", "inf", "nan"]


def test_single_month_backlog_is_written_with_bounded_rows_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    job = DistinctFacts(spark, str(tmp_path))
    job.take_batch(observations(spark), 0)
    rows_per_file = [
        row["count"]
        for row in job.result().groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 3000 and max(rows_per_file) < 200
