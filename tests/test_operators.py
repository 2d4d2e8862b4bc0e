"""Tests for the single-slice operators on a dataset small enough to verify by hand."""

import datetime

import pytest

from termatlas import schemas
from termatlas.operators import cleaning, filters, leaderboard, slices
from termatlas.operators.cleaning import AliasMode
from termatlas.sources.inputs import Inputs
from tests.support import assert_same_rows, create_df, make_observation

FIRST = datetime.date(2025, 3, 16)
SECOND = datetime.date(2025, 3, 23)
EXAMPLE_ROWS = [
    ("Arland", "Flatland", "weer", "weather", FIRST, 1),
    ("Arland", "Hillside", "météo", "weather", FIRST, 1),
    ("Arland", "Flatland", "voetbal", "football", SECOND, 1),
    ("Arland", "Harbour", "voetbal", "football", SECOND, 1),
    ("Arland", "Flatland", "weer", "weather", SECOND, 4),
    ("Arland", "Hillside", "grève", "strike", SECOND, 2),
    ("Arland", "Hillside", "loto", "lottery", SECOND, 6),
    ("Borvia", "North District", "fudbal", "soccer", FIRST, 1),
    ("Borvia", "North District", "fudbal", "soccer", FIRST, 1),
    ("Borvia", "Old Town District", "fudbal", "soccer", SECOND, 1),
    ("Borvia", "Old Town District", "xyz", None, FIRST, 1),
]


@pytest.fixture
def observations(spark):
    rows = [
        make_observation(
            country_name=country,
            region_name=region,
            term=term,
            translate=translation,
            week=str(week),
            rank=rank,
        )
        for country, region, term, translation, week, rank in EXAMPLE_ROWS
    ]
    return create_df(spark, rows)


@pytest.fixture
def aliases(spark):
    rows = [("Flatland", "Vlak Land", None), ("North", "Sever", None)]
    return create_df(spark, rows, schemas.REGION_ALIASES)


@pytest.fixture
def facts(observations, aliases):
    return slices.build_ranked_facts(observations, aliases)


@pytest.mark.parametrize(
    ("mode", "north"), [(AliasMode.LITERAL, "North"), (AliasMode.COMPACT, "Sever")]
)
def test_alias_matching_ignores_spaces_only_in_compact_mode(
    observations, aliases, mode, north
):
    names_df = cleaning.clean_trends(observations, aliases, mode).select(
        "region_name_final"
    )
    actual = {row[0] for row in names_df.collect()}
    assert actual == {north, "VlakLand", "Hillside", "Harbour", "OldTown"}


def test_clean_trends_is_idempotent(spark, awkward_data):
    inputs = Inputs(spark, awkward_data)
    cleaned_df = cleaning.clean_trends(inputs["observations"], inputs["region_aliases"])
    assert cleaned_df.count() == inputs["observations"].count()
    assert_same_rows(
        cleaning.clean_trends(cleaned_df, inputs["region_aliases"]), cleaned_df
    )


def test_leaderboard_keeps_ties_and_paginates_in_order(observations):
    leaderboard_df = leaderboard.country_leaderboard(
        leaderboard.count_rank_one_terms(observations)
    )
    pages = [
        leaderboard.get_leaderboard_page(leaderboard_df, page, size=1).collect()
        for page in (1, 2, 3)
    ]
    assert pages == [
        [("Borvia", "soccer", 3, 1, 1, 2)],
        [("Arland", "football, weather", 2, 2, 2, 2)],
        [],
    ]


def test_term_reach_for_single_term_group(spark, observations):
    groups_df = create_df(spark, [("soccer", "football")], schemas.TERM_GROUPS)
    reach_df = filters.filter_term(
        leaderboard.term_reach_by_country(observations, groups_df), "football"
    )
    assert_same_rows(
        reach_df, [("football", "Arland", 2, 1), ("football", "Borvia", 3, 2)]
    )


def test_term_metrics_for_single_country(facts):
    arland_df = filters.filter_country_weeks(facts, "Arland")
    translated_stats_df = slices.compute_term_stats(slices.display_term(arland_df), [])
    original_stats_df = slices.compute_term_stats(
        slices.display_term(arland_df, translated=False), []
    )
    assert slices.count_distinct_terms(translated_stats_df, []).collect() == [(2, 3, 6)]
    assert slices.count_distinct_terms(original_stats_df, []).collect() == [(3, 4, 6)]
    assert slices.get_most_frequent_term(original_stats_df, []).collect() == [
        ("voetbal", 2)
    ]
    assert_same_rows(
        slices.get_best_term_ranks(translated_stats_df, []),
        [
            ("weather", 1, FIRST, 100),
            ("football", 1, SECOND, 100),
            ("strike", 2, SECOND, 80),
        ],
    )


def test_filters_by_weeks_and_region(facts):
    assert filters.filter_country_weeks(facts, "Arland", [FIRST]).count() == 2
    assert filters.filter_country_weeks(facts, "Arland", []).count() == 0
    assert filters.filter_region(facts, "VLÁK-land").count() == 3
    assert filters.filter_region(facts).count() == 9


def test_word_clouds_show_original_terms_only_in_latin_script_countries(spark, facts):
    countries_df = create_df(
        spark, [("Arland", "AR", "ARL", True)], schemas.COUNTRY_REFERENCE
    )
    display_terms_df = slices.with_cloud_display_term(
        facts, countries_df, translated=False
    ).select("display_term")
    actual = {row[0] for row in display_terms_df.collect()}
    assert actual == {"weer", "météo", "voetbal", "grève", "soccer", None}
