"""Tests for the ML jobs, covering held-out performance and data leakage."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, lower, mode, pmod, when

from termatlas import schemas
from termatlas.models import (
    retention,
    scores,
    segments,
    subjects,
    translation,
    translation_check,
)
from termatlas.operators.directions import link_directions
from termatlas.operators.linking import build_star_edges
from termatlas.queries import estimates
from termatlas.queries.history import TOP_FIVE_SQL
from termatlas.queries.regional import RANKED_FACTS_SQL
from termatlas.queries.warehouse import DISTINCT_FACTS_SQL
from termatlas.schemas import TEXT
from termatlas.sources.inputs import Inputs
from tests import brute_force
from tests.support import assert_same_rows, create_df, make_observation, records, sql

WEEK = datetime.timedelta(days=7)


def test_translation_check_meets_auc_threshold_without_label_leakage(
    spark, medium_data
):
    reviews = Inputs(spark, medium_data)["translation_reviews"]
    predictions = translation_check.check_translations(reviews)
    rows = records(predictions.rows)
    assert_same_rows(
        predictions.rows.drop("p_correct"), reviews.select("review_id", "is_correct")
    )
    auc = brute_force.area_under_roc(rows, "p_correct", "is_correct")
    assert auc >= 0.85
    assert predictions.held_out_auc == pytest.approx(auc, abs=0.005)

    is_target_term = (
        col("term") == reviews.where("is_correct").agg(mode("term")).first()[0]
    )
    flipped_df = reviews.withColumn(
        "is_correct", col("is_correct") != is_target_term.eqNullSafe(True)
    )
    review_ids = reviews.where(is_target_term).select("review_id")
    before, after = (
        dict(result.rows.join(review_ids, "review_id").drop("is_correct").collect())
        for result in (predictions, translation_check.check_translations(flipped_df))
    )
    assert after == pytest.approx(before)


def test_retention_meets_auc_threshold_without_temporal_leakage(spark, medium_data):
    observations = Inputs(spark, medium_data)["observations"]
    predictions = retention.predict_retention(observations)
    auc = brute_force.area_under_roc(records(predictions.rows), "p_stay", "stayed")
    assert auc >= 0.75
    assert predictions.held_out_auc == pytest.approx(auc, abs=0.005)

    within_cutoff = col("week").try_cast("date") <= lit(retention.FIRST_PREDICTED_WEEK)
    cutoff_probs, full_probs = (
        {row[:3]: row.p_stay for row in result.rows.where(within_cutoff).collect()}
        for result in (
            retention.predict_retention(observations.where(within_cutoff)),
            predictions,
        )
    )
    assert cutoff_probs and full_probs == pytest.approx(cutoff_probs)


def test_retention_labels(spark, data):
    rows = sql(
        data, f"SELECT DISTINCT country_name, translate, week FROM ({TOP_FIVE_SQL})"
    )
    observed_keys = {tuple(row.values()) for row in rows if None not in row.values()}
    retained_keys = {
        (country, term, week - WEEK)
        for country, term, week in observed_keys
        if week.year > 1
    }
    labeled_weeks = {(country, week) for country, _, week in retained_keys}
    expected = [
        (*key, key in retained_keys if (key[0], key[2]) in labeled_weeks else None)
        for key in observed_keys
        if key[2] >= retention.FIRST_PREDICTED_WEEK
    ]
    predictions = records(estimates.term_retention_model(spark, data))
    assert all(0 <= row.pop("p_stay") <= 1 for row in predictions)
    assert_same_rows(predictions, expected)


def test_score_imputation_beats_rank_mean_baseline_without_label_leakage(
    spark, medium_data
):
    observations = Inputs(spark, medium_data)["observations"]
    imputed = scores.impute_scores(observations)
    scored_pdf = imputed.rows.toPandas().dropna(subset="score")
    rank_means = scored_pdf.groupby("rank", dropna=False).score.transform("mean")
    rmse = np.sqrt(((scored_pdf.estimate - scored_pdf.score) ** 2).mean())
    baseline_rmse = np.sqrt(((rank_means - scored_pdf.score) ** 2).mean())
    assert rmse <= 0.8 * baseline_rmse
    assert imputed.held_out_rmse == pytest.approx(rmse)

    is_target_term = col("term") == observations.agg(mode("term")).first()[0]
    perturbed_df = observations.withColumn(
        "score", col("score") / when(is_target_term, 9).otherwise(1)
    )
    reimputed = scores.impute_scores(perturbed_df)
    assert_same_rows(
        *(
            result.rows.where(is_target_term).drop("score")
            for result in (imputed, reimputed)
        )
    )


def test_every_edge_case_row_gets_a_prediction(spark, awkward_data):
    facts = records(estimates.impute_scores(spark, awkward_data))
    assert all(0 <= fact.pop("estimate") <= 100 for fact in facts)
    assert_same_rows(facts, sql(awkward_data, DISTINCT_FACTS_SQL))
    predictions = records(estimates.translation_check_model(spark, awkward_data))
    assert len(predictions) == 40 and all(
        0 <= row["p_correct"] <= 1 for row in predictions
    )


def assert_valid_segments(facts_pdf, segments_df):
    region_keys = ["country_name", "region_name_norm"]
    counts = facts_pdf.groupby([*region_keys, "translate"]).size().unstack(fill_value=0)
    segments_pdf = segments_df.toPandas().set_index(region_keys).sort_index()
    assert segments_pdf.fact_rows.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments_pdf.segment) == set(range(8))

    profiles = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    labels = segments_pdf.segment.to_numpy()
    centroids = [profiles[labels == label].mean(axis=0) for label in range(8)]
    distances = np.stack(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_regions_are_assigned_to_nearest_centroid(spark, data):
    facts_pdf = pd.DataFrame(sql(data, RANKED_FACTS_SQL))
    assert_valid_segments(facts_pdf, estimates.region_segments(spark, data))


def test_clustering_is_robust_to_common_and_region_specific_terms(spark):
    common_terms = [f"common {n}" for n in range(70)]
    rows = [
        ("Arland", str(r), term)
        for r in range(160)
        for term in [
            *common_terms * 3,
            common_terms[r * r % 70],
            *[f"kind {r % 8}"] * 6,
            *[f"own {r}"] * 12,
        ]
    ]
    schema = schemas.columns(country_name=TEXT, region_name_norm=TEXT, translate=TEXT)
    facts = create_df(spark, rows, schema)
    assert_valid_segments(facts.toPandas(), segments.cluster_regions(facts))


@pytest.mark.parametrize(("kinds", "used"), [(1, 1), (3, 3), (200, 8)])
def test_clustering_uses_as_many_segments_as_distinct_profiles_allow(
    spark, kinds, used
):
    # The regions differ only in one low-frequency term each.
    common_terms = [f"common {n}" for n in range(70)] * 3
    rows = [
        ("Arland", str(r), term)
        for r in range(200)
        for term in (*common_terms, f"rare {r % kinds}")
    ]
    schema = schemas.columns(country_name=TEXT, region_name_norm=TEXT, translate=TEXT)
    segments_df = segments.cluster_regions(create_df(spark, rows, schema), max_starts=2)
    assert segments_df.select("segment").distinct().count() == used


def test_variants_of_same_subject_share_a_label(spark):
    templates = "a{} tickets", "b{} marathon", "when is the c{}"
    background = [template.format(n) for template in templates for n in range(40)]
    texts = ["oslund marathon"] * 3 + [
        "when is the Oslund marathon",
        "marathons oslund 2025",
    ]
    texts += ["velmo tickets"] * 2 + ["ticket velmo's", "the blue whale band", "?!"]
    observations = create_df(
        spark, [make_observation(translate=text) for text in texts + background]
    )
    curated = [("velmo tickets", "Velmo"), ("the blue whale band", "velmo tickets")]
    groups = create_df(spark, curated, schemas.TERM_GROUPS)
    clusters = subjects.semantic_term_clusters(observations, groups)
    labels = {
        row.translate: (row.normalized_term, row.basis) for row in clusters.collect()
    }
    assert {text: labels.pop(text) for text in set(texts)} == {
        "oslund marathon": ("oslund marathon", "wording"),
        "when is the Oslund marathon": ("oslund marathon", "wording"),
        "marathons oslund 2025": ("oslund marathon", "wording"),
        "velmo tickets": ("Velmo", "curated"),
        "ticket velmo's": ("Velmo", "subject"),
        "the blue whale band": ("Velmo", "curated"),
        "?!": ("?!", "wording"),
    }
    assert labels == {text: (text, "wording") for text in background}


def test_assign_subjects_recovers_synthetic_clusters(spark):
    frequent_terms = ["oslo weather", "berlin marathon"] * 5
    rows = [make_observation(term=text, translate=text) for text in frequent_terms]
    expected = [["oslo marathon", "Oslo Marathon", "marathon oslo"]]
    for n in range(200):
        expected.append(
            [f"town{n} fair{n}", f"the fair{n} of town{n}", f"fair{n}s town{n} 2025"]
        )
    rows += [
        make_observation(term=text, translate=text)
        for texts in expected
        for text in texts
    ]
    rows += [
        make_observation(term="voetbal", translate=text)
        for text in ["soccer", "football"] * 4
    ]
    rows.append(make_observation(term="voetbal", translate="foot"))
    expected += [
        ["soccer", "football"],
        ["foot"],
        ["oslo weather"],
        ["berlin marathon"],
    ]
    clusters = brute_force.group_rows(
        records(subjects.assign_subjects(create_df(spark, rows))), "subject"
    )
    actual = [
        sorted(row["translate"] for row in members) for members in clusters.values()
    ]
    assert sorted(actual) == sorted(map(sorted, expected))


def test_cosine_similar_vectors_are_linked_across_bucket_tiles(spark):
    rng = np.random.default_rng(1)
    subject_ids = np.concatenate([np.zeros(200, int), np.arange(400) // 4 + 1])
    vectors = (
        rng.normal(size=(101, 32))[subject_ids] + rng.normal(0, 0.1, (600, 32))
    ).tolist()
    invalid_vectors = [
        None,
        [],
        vectors[0][:5],
        [0.0] * 32,
        [np.nan] * 32,
        [None, *vectors[0][1:]],
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors + invalid_vectors)), "node long, vector array<float>"
    )
    edges = link_directions(df, 0.9, tile_rows=64).toArrow()
    nodes, roots = build_star_edges(edges["node"].to_numpy(), edges["other"].to_numpy())
    expected_roots = subject_ids.searchsorted(subject_ids)
    assert dict(zip(nodes, roots)) == {
        n: root for n, root in enumerate(expected_roots) if n != root
    }


def test_translation_uses_reviews_observations_glossary_and_transliteration(spark):
    pairs = [
        ("weer oslo", "weather oslo"),
        ("weer oslo", None),
        ("kaart", "cart"),
        ("мир", "mir"),
    ]
    pairs += [
        ("kaart Oslo", ""),
        ("Рим weer", None),
        ("unheard of", None),
        (None, "nothing"),
    ]
    observations = create_df(
        spark, [make_observation(term=term, translate=text) for term, text in pairs]
    )
    review_rows = [
        (1, "kaart", "cart", False),
        (2, "kaart", "map", True),
        (3, "мир", "x", None),
    ]
    reviews = create_df(spark, review_rows, schemas.TRANSLATION_REVIEWS)
    translations_df = translation.translate_terms(observations, reviews)
    assert_same_rows(
        translations_df,
        [
            ("weer oslo", "weather oslo", "observed", 2, 1),
            ("kaart", "map", "reviewed", 1, 0),
            ("мир", "mir", "observed", 1, 0),
            ("kaart Oslo", "map Oslo", "glossary", 1, 1),
            ("Рим weer", "Rim weather", "glossary", 1, 1),
            ("unheard of", "unheard of", "unchanged", 1, 1),
        ],
    )
    filled_df = translation.fill_translations(observations, translations_df).select(
        "translate"
    )
    existing_texts = ["weather oslo", "cart", "mir", "nothing"]
    filled_texts = ["weather oslo", "map Oslo", "Rim weather", "unheard of"]
    assert sorted(row.translate for row in filled_df.collect()) == sorted(
        existing_texts + filled_texts
    )


def test_glossary_learns_from_pairs_of_unequal_length(spark):
    pairs = [
        ("weer in oslo", "weather oslo"),
        ("дом", "doom"),
        ("weer bern", None),
        ("мод", None),
    ]
    observations = create_df(
        spark, [make_observation(term=term, translate=text) for term, text in pairs]
    )
    translations_df = translation.translate_terms(
        observations, create_df(spark, [], schemas.TRANSLATION_REVIEWS)
    )
    glossary_translations_df = translations_df.where("method = 'glossary'").select(
        "term", "translate"
    )
    assert_same_rows(
        glossary_translations_df, [("weer bern", "weather bern"), ("мод", "mod")]
    )


def test_held_out_translations_are_recovered(spark, medium_data):
    inputs = Inputs(spark, medium_data)
    observations = inputs["observations"]
    reviews = inputs["translation_reviews"]
    is_held_out = pmod(F.hash("term"), lit(10)) == 0
    masked_df = observations.withColumn(
        "translate", when(~is_held_out, col("translate"))
    )
    predictions = translation.translate_terms(
        masked_df, reviews.where(~is_held_out)
    ).where(is_held_out)
    ground_truth = (
        observations.groupBy("term").agg(mode("translate").alias("true")).dropna()
    )
    eval_df = predictions.join(ground_truth, "term").where(col("true") != col("term"))
    is_correct = (lower("translate") == lower("true")).cast("int")
    count, accuracy = eval_df.agg(F.count("*"), avg(is_correct)).first()
    assert count > 200 and accuracy >= 0.75
