"""Tests for tie, null and duplicate handling on small inputs with hand-computed results."""

import datetime

import pytest

from termatlas.queries import cleaning, history, leaderboard, maps, quality, warehouse
from tests.support import assert_same_rows, make_observation, write_tables

W1, W2, W3, W4 = [datetime.date(2025, 3, day) for day in (2, 9, 16, 23)]
TUESDAY = datetime.date(2025, 3, 11)
R1, R2, R3, R4 = [datetime.date(2025, 3, day) for day in (25, 26, 27, 28)]
COUNTRIES = [("Arland", "AR", "ARL", True), ("Namland", "NA", "NAM", False)]


def make_example_observation(translate="weather", week=W3, rank=1, **overrides):
    """Build an observation that defaults to Upland in Arland, with any `overrides` applied."""
    if "refresh_date" in overrides:
        overrides["refresh_date"] = str(overrides["refresh_date"])
    return make_observation(translate=translate, week=str(week), rank=rank, **overrides)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, rows, expected, **tables):
        folder = write_tables(tmp_path, {"observations": rows, **tables})
        assert_same_rows(query(spark, folder), expected)

    return assert_query_result


def test_weekly_group_leaders(check):
    rows = [
        make_example_observation("a"),
        make_example_observation("a"),
        make_example_observation("A"),
        make_example_observation("a", region_name="Upland City"),
    ]
    rows += [
        make_example_observation("A", region_name="Mid"),
        make_example_observation("b", region_name="Mid"),
        make_example_observation("b", region_name="Low"),
    ]
    rows += [
        make_example_observation("c", region_name="Far"),
        make_example_observation("c", rank=2),
        make_example_observation(None, region_name="Sea"),
    ]
    rows += [
        make_example_observation("c", W2),
        make_example_observation("c", "soon"),
        make_example_observation("c", region_name=None),
    ]
    expected = [("Arland", W3, "a", 2, 0.5), ("Arland", W3, "b", 2, 0.5)]
    expected.append(("Arland", W2, "c", 1, 1.0))
    check(history.weekly_group_leaders, rows, expected, term_groups=[("A", "a")])


def test_latest_term_ranks(check):
    rows = [
        make_example_observation("a", W2, 2, refresh_date=R4),
        make_example_observation("a", W3, 3, refresh_date=R1),
    ]
    rows += [
        make_example_observation("a", W3, rank, refresh_date=R2) for rank in (5, 4, 4)
    ]
    rows += [
        make_example_observation("a", W4, 6),
        make_example_observation("a", W4, 1, refresh_date="?"),
        make_example_observation("b", "?"),
        make_example_observation(None),
    ]
    check(
        history.latest_term_ranks, rows, [("Arland", "upland", "a", W3, R2, 4, 40, 2)]
    )


def test_rank_movement(check):
    previous_ranks = {"up": 9, "down": 1, "same": 3, "left": 25, None: 1}
    current_ranks = {"up": 2, "down": 4, "same": 3, "left": 26, "new": 7}
    rows = [
        make_example_observation(term, W2, rank)
        for term, rank in previous_ranks.items()
    ] * 2
    rows += [
        make_example_observation(term, W3, rank) for term, rank in current_ranks.items()
    ]
    rows += [
        make_example_observation("up", W3, 20, region_name="Low"),
        make_example_observation("alone", TUESDAY),
    ]
    movements = [("up", 2, 9, "up"), ("down", 4, 1, "down"), ("same", 3, 3, "same")]
    movements += [("left", None, 25, "left"), ("new", 7, None, "entered")]
    check(
        history.rank_movement,
        rows,
        [("Arland", W3, *movement) for movement in movements],
    )


def test_term_streaks(check):
    rows = [
        make_example_observation("a", W1, 4),
        make_example_observation("a", W2, 2),
        make_example_observation("a", W2, 2),
        make_example_observation("a", "2025-3-9", 5),
    ]
    rows += [
        make_example_observation("a", TUESDAY, 1),
        make_example_observation("a", W3, 6),
        make_example_observation("a", W4, 3),
        make_example_observation(None),
        make_example_observation("a", "?"),
    ]
    streaks = [(W1, W2, 2, 2), (TUESDAY, TUESDAY, 1, 1), (W4, W4, 1, 3)]
    check(history.term_streaks, rows, [("Arland", "a", *streak) for streak in streaks])


def test_term_spread(check):
    occurrences = [
        ("a", W1, "X"),
        ("a", W4, "X"),
        ("A", W1, "Y"),
        ("a", W3, "Z"),
        ("a", W3, "Z"),
    ]
    occurrences += [("a", W1, None), ("b", W1, "X"), ("b", "?", "Y")]
    rows = [
        make_example_observation(term, week, country_name=country)
        for term, week, country in occurrences
    ]
    expected = [
        ("a", "X", W1, 0, 1, 3),
        ("a", "Y", W1, 0, 1, 3),
        ("a", "Z", W3, 14, 3, 3),
    ]
    check(history.term_spread, rows, expected, term_groups=[("A", "a")])


def test_rank_revision_history(check):
    snapshots = [
        (R1, "a"),
        (R1, "a"),
        (R2, "a"),
        (R2, "c"),
        (R3, "a"),
        (R3, "B"),
        (R4, "a"),
        (R4, None),
    ]
    rows = [
        make_example_observation(refresh_date=day, term=term)
        for day, term in [*snapshots, ("?", "A")]
    ]
    revisions = [(R1, R3, "a"), (R3, R4, "B"), (R4, None, "a")]
    check(
        history.rank_revision_history,
        rows,
        [("AR", "Upland", W3, 1, *revision) for revision in revisions],
    )


def test_country_similarity(check):
    terms_by_country = {
        "x": ["a", "a", "b", "c", None],
        "Y": ["A", "b", "d", None],
        "Z": ["e"],
        None: ["a"],
    }
    rows = [
        make_example_observation(term, country_name=country)
        for country in terms_by_country
        for term in terms_by_country[country]
    ]
    rows.append(make_example_observation("a", rank=6, country_name="Z"))
    check(
        history.country_similarity,
        rows,
        [("Y", "x", 3, 3, 2, 0.5)],
        term_groups=[("A", "a")],
    )


def test_related_terms(check):
    listings = [
        ["a", related_term, related_term, None] for related_term in "bbccddeeffggg"
    ]
    listings += [["a", "once"], ["a"], ["a"]]
    rows = [
        make_example_observation(term, region_name=str(n))
        for n, terms in enumerate(listings)
        for term in terms
    ]
    expected = [("a", "g", 3, 3 / 16, 1), ("g", "a", 3, 1.0, 1)]
    expected += [
        ("a", related_term, 2, 2 / 16, position)
        for position, related_term in enumerate("bcde", start=2)
    ]
    expected += [(related_term, "a", 2, 1.0, 1) for related_term in "bcdef"]
    check(history.related_terms, rows, expected)


def test_distinctive_region_terms(check):
    term_counts_by_region = {
        "Up": {"a": 3, "b": 4, "C": 3, "d": 3, "e": 2, None: 5},
        "Low": {"d": 5},
    }
    rows = [
        make_example_observation(term, region_name=region, score=float(n))
        for region in term_counts_by_region
        for term, count in term_counts_by_region[region].items()
        for n in range(count)
    ]
    top_terms = [
        ("up", "b", 4, 4, 4 / 3, 1),
        ("up", "C", 3, 3, 4 / 3, 2),
        ("up", "a", 3, 3, 4 / 3, 3),
    ]
    top_terms += [("up", "d", 3, 8, 0.5, 4), ("low", "d", 5, 8, 2.5, 1)]
    check(
        history.distinctive_region_terms,
        rows * 2,
        [("Arland", *row) for row in top_terms],
    )


def test_chart_completeness(check):
    rows = [
        make_example_observation(rank=rank, region_name="Full")
        for rank in (1, 1, 2, 3, 4, 5)
    ]
    rows += [
        make_example_observation(rank=rank, term=term)
        for rank, term in [(1, "a"), (1, "A"), (2, None), (4, "b")]
    ]
    rows += [
        make_example_observation(rank=9, region_name="Deep"),
        make_example_observation(week="?", region_name="Undated"),
    ]
    expected = [("AR", "Upland", W3, R1, [2, 3, 5], [1])]
    expected.append(("AR", "Deep", W3, R1, [1, 2, 3, 4, 5], []))
    check(quality.chart_completeness, rows, expected)


def test_translation_audit(check):
    translations_by_term = {
        "tie": ["b", "B"],
        "gap": [None, ""],
        "é": ["é", "é", "e"],
        "ok": ["ok"],
        None: [None],
    }
    rows = [
        make_example_observation(text, term=term)
        for term in translations_by_term
        for text in translations_by_term[term]
    ]
    expected = [
        ("tie", 2, 0, 2, "B", 0),
        ("gap", 2, 2, 0, None, 0),
        ("é", 3, 0, 2, "é", 2),
    ]
    check(quality.translation_audit, rows, expected)


def test_alias_audit(check):
    aliases = [("Up", "High", None), ("Up", "Top", "Arland")]
    aliases += [("Low", "Deep", None), ("No", "N", None)]
    rows = [
        make_example_observation(region_name=name)
        for name in ("Up", "Up", "Up City", "Low", None)
    ]
    rows.append(make_example_observation(region_name="Up", country_name="Namland"))
    geojson = (
        '{"type": "FeatureCollection", "features": [{"properties": {"NAME_1": "Top"}}]}'
    )
    expected = [("Up", None, "High", 1, 1, 0), ("Up", "Arland", "Top", 2, 3, 0)]
    expected += [("Low", None, "Deep", 1, 1, 1), ("No", None, "N", 0, 0, 0)]
    lookups = {
        "region_aliases": aliases,
        "boundary_files": [("bounds_ARL_1.json", geojson)],
    }
    check(maps.alias_audit, rows, expected, country_reference=COUNTRIES, **lookups)


def test_attach_iso3(check):
    name_code_pairs = [
        ("Arland", "NA"),
        ("Arland", "NA"),
        ("arland", "AR"),
        (None, None),
    ]
    rows = [
        make_example_observation(country_name=name, country_code=code)
        for name, code in name_code_pairs
    ]
    expected = [("Arland", "NA", "ARL", "NAM", 2), ("arland", "AR", None, "ARL", 1)]
    check(
        cleaning.attach_iso3,
        rows,
        [*expected, (*[None] * 4, 1)],
        country_reference=COUNTRIES,
    )


def test_remap_region_final(check):
    # Country code AR resolves to Arland, but no input row pairs that name with the region Low.
    rows = [
        make_example_observation(),
        make_example_observation(),
        make_example_observation(score=1.0),
        make_example_observation(country_name="Other", region_name="Low City"),
    ]
    matched_row = ("Arland", "AR", "Upland", "NA", "weer", "weather", W3, 1, "NA")
    unmatched_row = ("Arland", "AR", "Low City", None, "weer", "weather", W3, 1, "Low")
    aliases = [("Upland", "NA", None)]
    check(
        warehouse.remap_region_final,
        rows,
        [matched_row, matched_row, unmatched_row],
        region_aliases=aliases,
    )


def test_selector_options(check):
    rows = [
        make_example_observation("b", "2025-3-9"),
        make_example_observation("b", W2),
        make_example_observation("Z", W3),
        make_example_observation("", "?", country_name="Zed"),
    ]
    rows += [
        make_example_observation(None),
        make_example_observation("old", W1, 9, country_name="Deep"),
    ]
    options_by_selector = {
        "final_term": ["", "Z", "b", "new"],
        "country_name": ["Arland", "Zed"],
        "week": ["2025-03-09", "2025-03-16"],
    }
    expected = [
        (name, *option)
        for name in options_by_selector
        for option in enumerate(options_by_selector[name], start=1)
    ]
    check(leaderboard.selector_options, rows, expected, term_groups=[("old", "new")])


def test_primary_key_violations(check):
    rows = [
        make_example_observation(),
        make_example_observation(),
        make_example_observation("climate", country_name="Other"),
        make_example_observation(region_name=None, term=None),
    ]
    expected = [
        ("countries", "AR", None, None, 2, False),
        ("regions", "AR", None, None, 1, True),
    ]
    expected += [
        ("terms", None, None, "weer", 2, False),
        ("terms", None, None, None, 1, True),
    ]
    check(quality.primary_key_violations, rows, expected)


def test_dim_countries(check):
    names_by_code = {
        "A": ["z", "z", "a"],
        "B": ["b", "B", None],
        "C": [None],
        None: ["n", "n"],
    }
    rows = [
        make_example_observation(country_code=code, country_name=name)
        for code in names_by_code
        for name in names_by_code[code]
    ]
    expected = [("A", "z", 2, True), ("A", "a", 1, False)]
    expected += [("C", None, 1, True), (None, "n", 2, False)]
    expected += [("B", "B", 1, True), ("B", "b", 1, False), ("B", None, 1, False)]
    check(warehouse.dim_countries, rows, expected)


def test_dim_regions(check):
    rows = [
        make_example_observation(),
        make_example_observation(country_name="Other"),
        make_example_observation(region_name=None),
        make_example_observation(country_code=None),
    ]
    rows += [make_example_observation(region_name="Low City")] * 2
    expected = [
        ("Upland", "AR", "Upland", "High", 1, True),
        ("Upland", "AR", "Upland", "Upland", 1, False),
        ("Upland", None, "Upland", "Upland", 1, False),
        (None, "AR", None, None, 1, False),
        ("Low City", "AR", "Low ", "Low", 2, True),
    ]
    check(
        warehouse.dim_regions,
        rows,
        expected,
        region_aliases=[("Upland", "High", "Other")],
    )


def test_dim_terms(check):
    translations_by_term = {
        "t": ["a", "z"],
        "u": [None, "b"],
        "v": ["two"],
        None: ["a"],
    }
    rows = [
        make_example_observation(text, term=term)
        for term in translations_by_term
        for text in translations_by_term[term]
    ]
    groups = [("z", "Z"), ("z", "Z"), ("two", "y"), ("two", "x")]
    expected = [
        ("t", "z", "Z", 2, True),
        ("t", "a", "a", 1, False),
        (None, "a", "a", 1, False),
    ]
    expected += [("u", "b", "b", 1, True), ("u", None, None, 1, False)]
    expected += [("v", "two", "x", 1, True), ("v", "two", "y", 1, False)]
    check(warehouse.dim_terms, rows, expected, term_groups=groups)


def test_load_reconciliation(check):
    rows = [
        make_example_observation(),
        make_example_observation(),
        make_example_observation("climate"),
        make_example_observation(rank=None),
        make_example_observation(rank=9, term=None),
        make_example_observation(term=None),
    ]
    rows += [
        make_example_observation(country_name=None),
        make_example_observation(rank=2, country_name=None),
    ]
    expected = [
        ("Arland", 6, 7, 2, 1, 2, 0, 1, 2, 1),
        (None, 2, 2, 0, 0, 0, 2, 0, 0, 0),
    ]
    check(
        warehouse.load_reconciliation,
        rows,
        expected,
        term_groups=[("climate", "c")] * 2,
    )
