"""Brute-force Python reference implementations for logic that SQL cannot express."""

import csv
import datetime
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from termatlas.queries.maps import COUNTRY_BOUNDARIES_SQL
from termatlas.queries.regional import RANKED_FACTS_SQL
from termatlas.schemas import OBSERVATIONS
from termatlas.sources.extracts import NULL_TOKENS
from tests.support import sql


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def most_frequent(values):
    """Return the most frequent non-null value and its count, breaking ties by smallest value."""
    counts = Counter(value for value in values if value is not None)
    return min(
        counts.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
    )


def parse_date(text):
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text or "", re.ASCII)
    try:
        return match and datetime.date(*map(int, match.groups()))
    except ValueError:
        return None


def read_csv_records(folder):
    """Return the accepted records of every input CSV file, in file order."""
    accepted = []
    for file in sql(folder, "FROM csv_files"):
        header, *lines = list(
            csv.reader(filter(None, re.split(r"\r?\n", file["content"])))
        ) or [[]]
        for fields in lines:
            if len(fields) <= len(header):
                raw_row = {
                    n: value
                    for n, value in zip(header, fields)
                    if value not in NULL_TOKENS
                }
                row = {name: raw_row.get(name) for name in OBSERVATIONS.names}
                score = _parse_number(row["score"])
                rank = _parse_number(row["rank"])
                is_int32 = rank is not None and rank.is_integer() and abs(rank) < 2**31
                row |= {"score": score, "rank": int(rank) if is_int32 else None}
                accepted.append({"file_name": file["file_name"], **row})
    return accepted


def _parse_number(text):
    try:
        return float(text) if re.fullmatch(r"[-+.e\d]+", text or "") else None
    except ValueError:
        return None


def match_key(name):
    return re.sub(
        r"\W", "", unicodedata.normalize("NFKD", name or ""), flags=re.ASCII
    ).lower()


@cache
def similarity(a, b):
    return 2 * _count_matching_chars(a, b) / (len(a) + len(b)) if a or b else 1.0


def _count_matching_chars(a, b):
    for size in range(min(len(a), len(b)), 0, -1):
        for i in range(len(a) - size + 1):
            j = b.find(a[i : i + size])
            if j >= 0:
                return (
                    size
                    + _count_matching_chars(a[:i], b[:j])
                    + _count_matching_chars(a[i + size :], b[j + size :])
                )
    return 0


@cache
def facts_by_country(folder):
    return group_rows(sql(folder, RANKED_FACTS_SQL), "country_name")


@cache
def maps_by_country(folder):
    return group_rows(
        sql(folder, f"{COUNTRY_BOUNDARIES_SQL} ORDER BY position"), "country_name"
    )


def resolve_request(folder, country, region, weeks):
    """Return a request's match type, matched key, similarity score and matching facts."""
    facts = facts_by_country(folder).get(country, [])
    facts = [f for f in facts if weeks is None or (f["week"] and f["week"] in weeks)]
    if region not in (None, "All Regions"):
        request_key = match_key(region)
        keys = {fact["region_name_norm"] for fact in facts}
        score, key = max(
            ((similarity(key, request_key), key) for key in keys), default=(0, None)
        )
        if score >= 0.8:
            matched_facts = [fact for fact in facts if fact["region_name_norm"] == key]
            return "exact" if key == request_key else "fuzzy", key, score, matched_facts
    return "all", None, None, facts


def map_values(folder, country, region, match_type):
    boundaries = maps_by_country(folder).get(country, [])
    names_by_key = {
        match_key(row["boundary_name"]): row["boundary_name"] for row in boundaries
    }
    selected = None if match_type == "all" else names_by_key.get(match_key(region))
    features = [(row["position"], row["boundary_name"]) for row in boundaries]
    return [
        (position, name, 1.0 if selected in (None, name) else 0.1)
        for position, name in features
    ]


def word_cloud(texts, stop_words):
    counts = Counter(
        word
        for text in texts
        for token in re.findall(r"\w[\w']*", text or "")
        if not (word := token.lower().removesuffix("'s")).isdecimal()
        and word not in stop_words
    )
    for word in list(counts):
        if word.endswith("s") and not word.endswith("ss") and word[:-1] in counts:
            counts[word[:-1]] += counts.pop(word)
    top_words = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:200]
    return [(word, count, count / top_words[0][1]) for word, count in top_words]


def edit_distance(a, b, max_distance):
    """Return the Levenshtein distance, or some value above `max_distance` if it exceeds that."""
    if abs(len(a) - len(b)) > max_distance or max_distance == 0:
        return 0 if a == b else max_distance + 1
    mismatch = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if mismatch is None:
        return abs(len(a) - len(b))
    edits = (
        (mismatch + 1, mismatch + 1),
        (mismatch + 1, mismatch),
        (mismatch, mismatch + 1),
    )
    return 1 + min(edit_distance(a[i:], b[j:], max_distance - 1) for i, j in edits)


def find_similar_pairs(texts, max_distance=2):
    return [
        (a, b, distance)
        for a, b in combinations(sorted(set(texts)), 2)
        if (distance := edit_distance(a.lower(), b.lower(), max_distance))
        <= max_distance
    ]


def find_jaccard_pairs(texts, threshold=0.7):
    trigrams = {
        t: {t.lower()[i : i + 3] for i in range(len(t.lower()) - 2)} for t in texts
    }
    return [
        (a, b, jaccard)
        for a, b in combinations(sorted(text for text in trigrams if trigrams[text]), 2)
        if (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= threshold
    ]


def find_connected_components(adjacency):
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def dbscan(texts, max_distance=2, min_points=3):
    adjacency = {text: set() for text in texts}
    for a, b, _ in find_similar_pairs(texts, max_distance):
        adjacency[a].add(b)
        adjacency[b].add(a)
    core = {
        text
        for text, neighbours in adjacency.items()
        if len(neighbours) + 1 >= min_points
    }
    labels = find_connected_components({text: adjacency[text] & core for text in core})
    return [
        (
            text,
            min(labels[point] for point in (neighbours | {text}) & core),
            text in core,
        )
        for text, neighbours in adjacency.items()
        if (neighbours | {text}) & core
    ]


def read_translations(folder, table="observations"):
    rows = sql(
        folder, f"SELECT DISTINCT translate FROM {table} WHERE translate IS NOT NULL"
    )
    return [row["translate"] for row in rows]


def area_under_roc(rows, probability_col, label_col):
    positives = [row[probability_col] for row in rows if row[label_col] is True]
    negatives = [row[probability_col] for row in rows if row[label_col] is False]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
