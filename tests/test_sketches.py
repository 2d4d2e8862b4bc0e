"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter

from termatlas.operators.sketches import QUANTILES, estimate_frequent_terms
from termatlas.queries import estimates
from termatlas.queries.history import TOP_FIVE_SQL
from tests.brute_force import group_rows
from tests.support import records, sql


def test_request_metrics_are_within_five_percent(spark, data):
    rows_by_country = group_rows(
        sql(data, f"{TOP_FIVE_SQL} AND country_name IS NOT NULL"), "country_name"
    )
    results_by_request = group_rows(
        records(estimates.approx_request_metrics(spark, data)), "request_id"
    )
    for request in sql(data, "FROM dashboard_requests"):
        weeks, display_column = request["weeks"], (
            "term" if request["translated"] is False else "translate"
        )
        rows = rows_by_country[request["country_name"]]
        rows = [
            row
            for row in rows
            if weeks is None or (row["week"] and row["week"] in weeks)
        ]
        (result,) = results_by_request[request["request_id"]]
        for metric, max_rank in (("ranked_terms", 5), ("rank_one_terms", 1)):
            exact_count = len(
                {row[display_column] for row in rows if row["rank"] <= max_rank}
                - {None}
            )
            assert abs(result[metric] - exact_count) <= 0.05 * exact_count


def assert_frequent_terms(actual_df, rows):
    exact_counts = Counter((row["country_name"], row["translate"]) for row in rows)
    country_totals = Counter(row["country_name"] for row in rows)
    estimates_by_key = {
        (country, term): rest for country, term, *rest in actual_df.collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * country_totals[key[0]]
    } <= set(estimates_by_key)
    for key, (estimate, total) in estimates_by_key.items():
        assert total == country_totals[key[0]]
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_frequent_terms(spark, data):
    rows = sql(
        data,
        "FROM observations WHERE country_name IS NOT NULL AND translate IS NOT NULL",
    )
    assert_frequent_terms(estimates.approx_frequent_terms(spark, data), rows)


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_expr = (
        "CASE WHEN id % 3 = 0 THEN id % 99 WHEN id % 251 = 0 THEN -1 ELSE id + 100 END"
    )
    df = spark.range(200_000).selectExpr(
        "'Arland' country_name", f"string({term_expr}) translate"
    )
    assert_frequent_terms(estimate_frequent_terms(df), records(df))


def test_score_quantile_rank_error_is_within_one_percent(spark, data):
    groups = sql(
        data,
        """SELECT country_name, rank, list(score) AS scores FROM observations
        WHERE country_name IS NOT NULL AND rank BETWEEN 1 AND 25 AND isfinite(score)
        GROUP BY ALL""",
    )
    scores_by_group = {
        (group["country_name"], group["rank"]): group["scores"] for group in groups
    }
    for row in records(estimates.approx_score_quantiles(spark, data)):
        scores = scores_by_group.pop((row["country_name"], row["rank"]))
        assert row["scored_rows"] == len(scores)
        for name, quantile in QUANTILES.items():
            assert row[name] in scores
            assert sum(score <= row[name] for score in scores) >= (
                quantile - 0.01
            ) * len(scores)
            assert sum(score < row[name] for score in scores) <= (
                quantile + 0.01
            ) * len(scores)
    assert not scores_by_group
