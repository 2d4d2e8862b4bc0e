"""A small test dataset that is dense with edge cases.

All data here is synthetic, including the corrupted texts and files.
"""

import csv
import datetime
import io
import json
import random

from termatlas.schemas import OBSERVATIONS

_COUNTRIES = [
    ("Arland", "AR", "ARL", True),
    ("Borvia", "NA", "BOR", False),
    ("Çeltia", "CE", "CEL", True),
    ("Dunmark", "DU", "DUN", True),
    ("Nodataria", "NO", "NOD", True),
]
_REGIONS = [
    "Upland",
    "Upland District",
    "UPLAND",
    "State of São Pedro",
    "Sa\u0303o Pedro",
    "Special Region of Low Vale",
    "Łómar-2 Oblast",
    "Wallonia",
    "Walloon\\ss\tCity",
    "Statesboro",
    "Regioné",
    "abcdx",
    "abcdy",
    "Angland",
    "City",
    "東京",
    "",
]
_TERMS = [
    ("weer", "weather"),
    ("weer ", "weather "),
    ("Weer", "Weather"),
    ("météo", "weathers"),
    ("météo", "météo"),
    ("voetbal", "football"),
    ("voetbal", "soccer"),
    ("футбол", "footbal"),
    ("the king's 2 glasses", "The King's 2 Glasses"),
    ("'glass' ٣ x_1", 'glass, "kings" \\ \'tis'),
    ("line\nbreak", "two\r\nlines\r"),
    ("🎲 dice", "🎲 dice"),
    ("Ａ wide", "Ａ dice"),
    ("null", "NA"),
    ("x", ""),
    ("", "ox"),
    ("long " * 600, "long " * 600),
    ("longer " * 400, "long " * 600 + "s"),
]
_WEEKS = [
    "2025-03-02",
    "2025-03-09",
    "2025-3-9",
    "2025-03-16",
    "2025-03-25",
    "2025-02-23",
]
_REFRESHES = ["2025-03-25", "2025-3-25", "2025-03-26", "2025-04-01"]
_EDGE_CASE_DATES = [
    "2025-02-30",
    "03/16/2025",
    "20250316",
    "2025-03",
    " 2025-03-16",
    "2025-03-16\n",
    "2025-03-16 00:00:00",
    "٢٠٢٥-03-16",
    "0000-01-01",
    "0001-01-07",
    "9999-12-31",
    "",
]


def tables():
    """Generate all input tables deterministically."""
    rng = random.Random(7)
    observations = _generate_observations(rng, 900)
    updates = _generate_observations(rng, 240)
    for row in updates:
        row["batch_no"] = rng.choice([-1, 0, 5])
        if rng.random() < 0.2:
            row[rng.choice(["term", "region_name", "country_code"])] = "new"
        if rng.random() < 0.2:
            row["translate"] = rng.choice(["WEATHER", "socer", "b", "unlike any other"])
    return {
        "observations": observations,
        "observation_updates": updates,
        "csv_files": _generate_csv_files(rng),
        "term_groups": _build_term_groups(),
        "dashboard_requests": _generate_requests(rng),
        "translation_reviews": [
            (
                review_id,
                *rng.choice([*_TERMS, (None, None)]),
                rng.choice([True, False, None]),
            )
            for review_id in range(40)
        ],
        "country_reference": _COUNTRIES,
        "region_aliases": [
            ("Upland", "Hoog Land", None),
            ("Upland", "Oberland", "Borvia"),
            ("Angland", "NA", None),
            ("ofLowVale", "Low Vale", None),
            ("Statesboro", "Nowhere", "Çeltia"),
            ("Unused", "Wallonie", None),
        ],
        "boundary_files": _build_boundary_files(),
        "stop_words": [("the",), ("of",)],
    }


def _generate_observations(rng, min_rows):
    rows = []
    while len(rows) < min_rows:
        name, code = rng.choice([*_COUNTRIES[:4], _COUNTRIES[0], ("Unlisted", "UN")])[
            :2
        ]
        term, translation = rng.choice(_TERMS + _TERMS[:1] * 6)
        row = {
            "country_name": name,
            "country_code": code,
            "region_name": rng.choice(_REGIONS + _REGIONS[:1] * 8),
            "region_code": f"{code}-01",
            "term": term,
            "translate": translation,
            "week": rng.choice(_WEEKS),
            "refresh_date": rng.choice(_REFRESHES),
            "score": rng.choice([10.0, 55.5, 100.0]),
            "rank": rng.choice([1, 1, 2, 3, 4, 5, 6, 25]),
        }
        dirty_values = {
            "country_name": ["ARLAND", "Borvia", ""],
            "country_code": ["ar", "AR", "AR ", "A"],
            "region_code": ["A", "XX-01"],
            "week": _EDGE_CASE_DATES,
            "refresh_date": _EDGE_CASE_DATES,
            "score": [float("nan"), float("inf"), -5.0],
            "rank": [0, -1, 26],
        }
        for column in row:
            if rng.random() < 0.04:
                row[column] = None
            elif column in dirty_values and rng.random() < 0.06:
                row[column] = rng.choice(dirty_values[column])
        rows += [dict(row) for _ in range(rng.choice([1, 1, 1, 2]))]
    return rows


def _build_term_groups():
    return [
        ("weathers", "weather"),
        ("weathers", "weather"),
        ("Weather", "weather"),
        ("weather", "weather"),
        ("soccer", "football"),
        ("soccer", "ball games"),
        ("footbal", "soccer"),
        ("NA", None),
        (None, "untranslated"),
        ("a", "ox"),
        ("ox", "yak"),
        ("yak", "ox"),
    ]


def _generate_csv_files(rng):
    def to_csv(rows, header, **csv_options):
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, header, extrasaction="ignore", **csv_options)
        writer.writeheader()
        writer.writerows(
            row for row in rows if not any("\n" in str(v) for v in row.values())
        )
        return buffer.getvalue()

    standard_csv = to_csv(
        _generate_observations(rng, 120), OBSERVATIONS.names, lineterminator="\n"
    )
    reordered_header = [
        "note",
        *reversed(OBSERVATIONS.names[:3] + OBSERVATIONS.names[4:]),
    ]
    ragged_csv = (
        "rank,score,term,week,Country_Name,country_name\r\n"
        '3.0,1e2,"a, ""b""",2025-3-9,x,Arland\r\n'
        "\r\n"
        '2.5,high,"NA",pending\r\n'
        "1,2,too,long,by,one,\r\n"
        "99999999999,inf, back\\slash ,2025-02-30,,#N/A N/A\n"
        "   \n"
        '-4,.5,"",None'
    )
    valid_csv = (
        "country_code,region_name,term,translate\n" + "AR,Upland,weer,weather\n" * 2
    )
    return [
        ("usual.csv", standard_csv),
        ("usual again+1%.csv", standard_csv),
        (
            "quoted.csv",
            to_csv(
                _generate_observations(rng, 120),
                reordered_header,
                quoting=csv.QUOTE_ALL,
            ),
        ),
        ("ragged.csv", ragged_csv),
        ("sound.csv", valid_csv),
        ("two_labels.csv", valid_csv.replace("weather", "soccer")),
        ("header_only.csv", "term,rank\n"),
        ("empty.csv", ""),
    ]


def _build_boundary_files():
    def make_feature(name, alternate_names="NA"):
        ring = [[0, 0.5], [1.25, -3], [-170.123456789, 80], [0, 0.5]]
        return {
            "type": "Feature",
            "properties": {
                "NAME_1": name,
                "VARNAME_1": alternate_names,
                "NL_NAME_1": None,
            },
            "geometry": {
                "type": "MultiPolygon",
                "coordinates": [[ring, ring[:2]], [ring]],
            },
        }

    def to_geojson(*features, **json_options):
        return json.dumps(
            {"type": "FeatureCollection", "features": features}, **json_options
        )

    arland_geojson = to_geojson(
        make_feature("Hoog Land", "Upland|Highland"),
        make_feature(None),
        make_feature("São Pedro"),
        make_feature("Sao Pedro", "UP-LAND"),
        make_feature("Wallonie"),
        make_feature("abcde"),
        make_feature("NA"),
        make_feature("東京都") | {"geometry": None},
        make_feature("Golan"),
        make_feature("Golan"),
        make_feature("All Regions"),
    )
    return [
        ("bounds_ARL_1.json", arland_geojson),
        (
            "bounds_BOR_1.json",
            to_geojson(make_feature("Oberland"), make_feature("abcdz"), indent=1),
        ),
        ("bounds_CEL_1.json", arland_geojson[:-200]),
        ("bounds_DUN_1.json", to_geojson()),
        (
            "bounds_NOD_1.json",
            to_geojson(make_feature("Hoog Land"), ensure_ascii=False),
        ),
        ("bounds_XXX_1.json", to_geojson(make_feature("Elsewhere"))),
        ("bounds_TWO_1.json", arland_geojson + arland_geojson),
        ("bounds_ARR_1.json", f"[{arland_geojson}]"),
        ("bounds_ARL_2.json", arland_geojson),
    ]


def _generate_requests(rng):
    days = [datetime.date(2025, 3, day) for day in (2, 9, 16, 25, 30)]
    weeks = [
        None,
        None,
        [],
        [None],
        days[:1],
        days[1:3],
        [days[2], None, days[2]],
        days[4:],
    ]
    regions = [
        None,
        "All Regions",
        "Hoog Land",
        "hoogland ",
        "São Pedro",
        "Wallonie",
        "abcde",
    ]
    regions += ["abcdz", "Oberlant", "Golan", "NA", "", "東京都"]
    countries = ["Arland"] * 6 + [
        "Borvia",
        "Borvia",
        "Çeltia",
        "Nodataria",
        "arland",
        None,
    ]
    column_choices = countries, regions, weeks, [True, False, None]
    return [
        (request_id, *map(rng.choice, column_choices)) for request_id in range(-5, 400)
    ]
