"""Tests for GeoJSON boundary files and matching region names to boundaries."""

import json
from fractions import Fraction

from termatlas import schemas
from termatlas.plans import reports
from termatlas.queries import maps
from termatlas.queries.cleaning import CLEAN_REGION_NAMES_SQL
from termatlas.queries.ingestion import SCAN_BOUNDARIES_SQL
from termatlas.queries.shared import get_boundaries, get_ranked_facts
from termatlas.sources import geojson
from termatlas.sources.documents import read_documents
from termatlas.sources.inputs import Inputs
from tests import brute_force
from tests.brute_force import maps_by_country, match_key, similarity
from tests.support import assert_same_rows, create_df, sql


def expected_best_matches(data_dir):
    names_sql = f"SELECT DISTINCT country_name, region_name_final FROM ({CLEAN_REGION_NAMES_SQL})"
    for country, name in map(dict.values, sql(data_dir, names_sql)):
        candidates = [
            row["match_name"] for row in maps_by_country(data_dir).get(country, [])
        ]
        if candidates and name is not None:
            neg_score, best_match = min(
                (-similarity(name, candidate), candidate) for candidate in candidates
            )
            yield country, name, best_match, -neg_score


def expected_poor_matches(data_dir):
    return [
        (
            country,
            name,
            best_match,
            float(round(Fraction(score).limit_denominator(1000), 3)),
        )
        for country, name, best_match, score in expected_best_matches(data_dir)
        if score < 0.8
    ]


def expected_boundary_coverage(data_dir):
    for country, boundaries in maps_by_country(data_dir).items():
        for boundary in boundaries:
            name = boundary["boundary_name"]
            match_type, key, _, facts = brute_force.resolve_request(
                data_dir, country, name, None
            )
            match = (
                ("none", None, []) if match_type == "all" else (match_type, key, facts)
            )
            yield (country, boundary["position"], name), boundary, *match


def test_best_boundary_match(spark, data):
    assert_same_rows(maps.best_boundary_match(spark, data), expected_best_matches(data))


def test_poor_matches_and_their_counts(spark, data):
    poor_matches = expected_poor_matches(data)
    assert_same_rows(maps.poor_region_matches(spark, data), poor_matches)
    counts = [
        (country, len(rows))
        for country, rows in brute_force.group_rows(poor_matches, 0).items()
    ]
    assert_same_rows(maps.poor_match_counts(spark, data), counts)


def test_alias_suggestions(spark, data):
    def get_match_keys(boundary):
        properties = json.loads(boundary["feature"])["properties"]
        alt_names = "|".join(
            properties[name] or "" for name in ("VARNAME_1", "NL_NAME_1")
        ).split("|")
        names = [
            boundary["boundary_name"],
            *(name for name in alt_names if name != "NA"),
        ]
        return set(map(match_key, names)) - {""}

    expected = []
    for country, name, _, _ in expected_poor_matches(data):
        matches = [
            b
            for b in maps_by_country(data)[country]
            if match_key(name) in get_match_keys(b)
        ]
        expected.append(
            (
                country,
                name,
                matches[0]["boundary_name"] if matches else None,
                len(matches),
            )
        )
    assert any(row[3] for row in expected)
    assert_same_rows(maps.alias_suggestions(spark, data), expected)


def test_boundary_coverage(spark, data):
    expected = [
        (
            *boundary_id,
            match_type,
            key,
            len(facts),
            len({fact["week"] for fact in facts} - {None}),
        )
        for boundary_id, _, match_type, key, facts in expected_boundary_coverage(data)
    ]
    assert_same_rows(maps.boundary_coverage(spark, data), expected)


def test_map_layers_preserve_order_and_geometry_and_include_top_term(
    spark, data, tmp_path
):
    inputs = Inputs(spark, data)
    result = reports.export_map_layers(
        get_ranked_facts(inputs), get_boundaries(inputs), str(tmp_path)
    )

    point_counts = {
        (r["iso3"], r["position"]): r["point_count"]
        for r in sql(data, SCAN_BOUNDARIES_SQL)
    }
    expected = []
    for boundary_id, boundary, _, _, facts in expected_boundary_coverage(data):
        term, count = brute_force.most_frequent(
            f["translate"] for f in facts if f["rank"] == 1
        )
        expected.append(
            (
                *boundary_id,
                term,
                count or 0,
                point_counts[boundary["iso3"], boundary["position"]],
            )
        )
    assert_same_rows(result, expected)

    layers = [
        json.loads(file.read_bytes()) for file in tmp_path.glob("map_layers/*/part-*")
    ]
    assert len(layers) == len(maps_by_country(data))
    for layer in layers:
        source_boundaries = maps_by_country(data)[layer["country"]["country_name"]]
        geometries = [
            json.loads(row["feature"])["geometry"] for row in source_boundaries
        ]
        assert layer["type"] == "FeatureCollection"
        assert [feature["geometry"] for feature in layer["features"]] == geometries


def test_boundary_report_skips_and_lists_unreadable_files(
    spark, awkward_data, tmp_path
):
    input_dir = tmp_path / "documents"
    input_dir.mkdir()
    for file in sql(awkward_data, "FROM boundary_files"):
        (input_dir / file["file_name"]).write_bytes(file["content"].encode())
    boundaries = reports.write_boundary_report(
        read_documents(spark, str(input_dir)), str(tmp_path)
    )
    assert_same_rows(boundaries, sql(awkward_data, SCAN_BOUNDARIES_SQL))
    assert dict(spark.read.parquet(f"{tmp_path}/unreadable_files").collect()) == {
        "bounds_CEL_1.json": "not one complete JSON object",
        "bounds_TWO_1.json": "not one complete JSON object",
        "bounds_ARR_1.json": "not one complete JSON object",
        "bounds_DUN_1.json": "no features",
        "bounds_ARL_2.json": "unexpected file name",
    }


def test_scan_boundaries_supports_polygons_and_custom_file_name_pattern(spark):
    polygon = {"type": "Polygon", "coordinates": [[[1, 2], [3, -4], [1, 2]]]}
    content = json.dumps(
        {"features": [{"properties": {"NAME_1": "Isle"}, "geometry": polygon}]}
    )
    documents = create_df(spark, [("ISL.geojson", content)], schemas.DOCUMENTS)
    (row,) = geojson.with_extent(
        geojson.scan_boundaries(documents, r"(\w+)\.geojson")
    ).collect()
    assert (row.iso3, row.point_count, row.max_lon, row.min_lat) == (
        "ISL",
        3,
        3.0,
        -4.0,
    )
