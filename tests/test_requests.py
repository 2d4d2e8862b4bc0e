"""Tests that compare dashboard results with a brute-force evaluation of each request."""

from collections import Counter

from termatlas.operators import selections
from termatlas.operators.word_clouds import compute_phrase_frequencies
from termatlas.plans import reports
from termatlas.queries import regional
from termatlas.queries.shared import get_boundaries, get_ranked_facts
from termatlas.schemas import LONG, TEXT, columns
from termatlas.sources.inputs import Inputs
from tests import brute_force
from tests.support import assert_same_rows, create_df, sql


def resolve_requests(folder):
    for request in sql(folder, "FROM dashboard_requests"):
        selection = request["country_name"], request["region"], request["weeks"]
        yield request, *brute_force.resolve_request(folder, *selection)


def metrics(match_type, facts, display_column):
    terms = {fact[display_column] for fact in facts} - {None}
    rank_one_terms = {fact[display_column] for fact in facts if fact["rank"] == 1} - {
        None
    }
    region_count = (
        len({fact["region_name_final"] for fact in facts}) if match_type == "all" else 1
    )
    return (
        len(rank_one_terms),
        len(terms),
        region_count,
        *brute_force.most_frequent(fact[display_column] for fact in facts),
    )


def expected_rank_table(facts, display_column):
    for term, rows in brute_force.group_rows(facts, display_column).items():
        best_rank = min(row["rank"] for row in rows)
        weeks = [
            row["week"] for row in rows if row["rank"] == best_rank and row["week"]
        ]
        yield term, best_rank, max(weeks, default=None), (6 - best_rank) * 20


def test_resolve_region(spark, data):
    expected = []
    for request, match_type, key, score, facts in resolve_requests(data):
        region_name = (
            None
            if match_type == "all"
            else min(fact["region_name_final"] for fact in facts)
        )
        expected.append(
            (request["request_id"], match_type, key, region_name, score, len(facts))
        )
    assert {row[1] for row in expected} == {"exact", "fuzzy", "all"}
    assert_same_rows(regional.resolve_region(spark, data), expected)


def test_closest_data_region_ignores_week_filter(spark, awkward_data):
    expected = []
    for request in sql(awkward_data, "FROM dashboard_requests"):
        country = request["country_name"]
        region = request["region"]
        _, key, score, _ = brute_force.resolve_request(
            awkward_data, country, region, None
        )
        expected.append((request["request_id"], key, score))
    assert_same_rows(
        regional.closest_data_region(spark, awkward_data).drop("wanted_key"), expected
    )


def test_region_highlight(spark, data):
    expected = [
        (request["request_id"], *value)
        for request, match_type, *_ in resolve_requests(data)
        for value in brute_force.map_values(
            data, request["country_name"], request["region"], match_type
        )
    ]
    assert_same_rows(regional.region_highlight(spark, data), expected)


def test_regional_report_and_output_tables_match_brute_force(spark, data, tmp_path):
    inputs = Inputs(spark, data)
    report_df = reports.write_regional_report(
        inputs["dashboard_requests"],
        get_ranked_facts(inputs),
        get_boundaries(inputs),
        inputs["country_reference"],
        inputs["stop_words"],
        str(tmp_path),
    )

    stop_words = {row["word"] for row in sql(data, "FROM stop_words")}
    latin_script_countries = {
        row["country_name"]
        for row in sql(data, "FROM country_reference WHERE latin_script")
    }
    expected = {"answers": [], "map_values": [], "rank_tables": [], "word_weights": []}
    for request, match_type, _, _, facts in resolve_requests(data):
        request_id, country = request["request_id"], request["country_name"]
        if country not in brute_force.maps_by_country(data):
            expected["answers"].append((request_id, "no_map", *[None] * 5))
            continue
        display_column = "term" if request["translated"] is False else "translate"
        texts = [
            fact[display_column if country in latin_script_countries else "translate"]
            for fact in facts
        ]
        for table_name, rows in {
            "answers": [(match_type, *metrics(match_type, facts, display_column))],
            "map_values": brute_force.map_values(
                data, country, request["region"], match_type
            ),
            "rank_tables": expected_rank_table(facts, display_column),
            "word_weights": brute_force.word_cloud(texts, stop_words),
        }.items():
            expected[table_name] += [(request_id, *row) for row in rows]

    assert_same_rows(report_df, expected.pop("answers"))
    requests_df = spark.read.parquet(f"{tmp_path}/requests")
    for table_name, rows in expected.items():
        written_df = spark.read.parquet(f"{tmp_path}/{table_name}")
        join_key = written_df.columns[0]
        assert_same_rows(
            requests_df.select("request_id", join_key)
            .join(written_df, join_key)
            .drop(join_key),
            rows,
        )


def test_request_word_clouds_match_per_request_phrase_frequencies(spark, data):
    latin_script_countries = {
        row["country_name"]
        for row in sql(data, "FROM country_reference WHERE latin_script")
    }
    term_counts = Counter()
    for request, _, _, _, facts in resolve_requests(data):
        use_original = (
            request["translated"] is False
            and request["country_name"] in latin_script_countries
        )
        if request["country_name"] in brute_force.maps_by_country(data):
            display_column = "term" if use_original else "translate"
            term_counts.update(
                (request["request_id"], fact[display_column]) for fact in facts
            )
    schema = columns(request_id=LONG, display_term=TEXT, count=LONG)
    stats_df = create_df(
        spark, [(*key, count) for key, count in term_counts.items()], schema
    )
    expected_df = compute_phrase_frequencies(
        stats_df, ["request_id"], Inputs(spark, data)["stop_words"]
    )
    assert_same_rows(regional.request_word_clouds(spark, data), expected_df)


def test_only_keys_without_exact_match_are_fuzzy_matched(
    spark, awkward_data, monkeypatch
):
    original_similar_regions = selections.similar_regions
    queried_keys = set()

    def spy_similar_regions(wanted, *args):
        queried_keys.update(wanted.select("country_name", "wanted_key").collect())
        return original_similar_regions(wanted, *args)

    monkeypatch.setattr(selections, "similar_regions", spy_similar_regions)
    regional.resolve_region(spark, awkward_data)
    unmatched_keys = {
        (request["country_name"], brute_force.match_key(request["region"]))
        for request, match_type, *_ in resolve_requests(awkward_data)
        if match_type != "exact"
    }
    assert queried_keys and queried_keys <= unmatched_keys
