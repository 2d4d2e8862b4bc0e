"""Test language identification against reference n-gram profiles and held-out labels."""

from collections import Counter

import pytest

from termatlas.llm import language, queries
from termatlas.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records

TRAINING_TEXTS = {
    lang: generate_text(1, 50_000 if lang == "aa" else 3000, lang) for lang in SYLLABLES
}


def reference_profile(text, size):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, profiles):
    doc_profile = reference_profile(text or "", language.DOCUMENT_PROFILE_SIZE)
    if not doc_profile:
        return "und", 0.0
    penalty = max(language.DOCUMENT_PROFILE_SIZE, *map(len, profiles.values()))

    def rank_distance(lang):
        ranks = {ngram: rank for rank, ngram in enumerate(profiles[lang])}
        return sum(
            abs(ranks[g] - rank) if g in ranks else penalty
            for rank, g in enumerate(doc_profile)
        )

    best_lang = min(sorted(profiles), key=rank_distance)
    return best_lang, 1 - rank_distance(best_lang) / (penalty * len(doc_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, text, lang, None, None) for lang, text in TRAINING_TEXTS.items()]
    rows += [
        (2, "qqq qqq", None, None, None),
        (3, None, "dd", None, None),
        (4, "1", "dd", "", 1),
    ]
    profiles_df = language.build_language_profiles(
        with_clashing_columns(table(spark, "documents", rows))
    )
    return spark.createDataFrame(profiles_df.toArrow())


def test_predictions_match_reference(spark, profiles):
    # The long text starts in a language other than its dominant one.
    long_text = f"{generate_text(2, 5000, 'bb')} {generate_text(2, 60_000, 'cc')}"
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(generate_text(3, n, lang) for lang in SYLLABLES for n in (1, 5, 5, 400)),
    ]
    ref_profiles = {
        lang: reference_profile(text, language.LANGUAGE_PROFILE_SIZE)
        for lang, text in TRAINING_TEXTS.items()
    }
    docs_df = with_clashing_columns(create_documents_df(spark, texts, lang="zz"))
    predictions_df = language.identify_languages(docs_df, profiles).select(
        "text", "lang_pred", "score"
    )
    assert_same_rows(
        predictions_df,
        [(text, *reference_prediction(text, ref_profiles)) for text in texts],
    )
    assert reference_prediction(long_text, ref_profiles)[0] == "cc"


def test_filters_out_unknown_languages(spark, profiles):
    known_texts = [generate_text(4, 60, lang) for lang in SYLLABLES]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*known_texts, None, "", "12 34", "日本語のテキスト"]
        )
    )
    assert_same_rows(
        language.filter_known_languages(docs_df, profiles), docs_df.filter("doc_id < 3")
    )


def test_breaks_ties_by_language_code(spark):
    docs_df = create_documents_df(spark, ["kalo"], lang="yy").union(
        create_documents_df(spark, ["kalo"], lang="xx")
    )
    predictions_df = language.identify_languages(
        docs_df, language.build_language_profiles(docs_df)
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("xx", 1.0)] * 2)


def test_handles_empty_tables(spark, profiles):
    empty_df = create_documents_df(spark, [])
    assert language.identify_languages(empty_df, profiles).isEmpty()
    empty_profiles_df = language.build_language_profiles(empty_df)
    predictions_df = language.identify_languages(
        create_documents_df(spark, ["ka"]), empty_profiles_df
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_held_out_accuracy(spark, medium_data):
    docs_df = read_table(spark, medium_data, "documents")
    rows = records(
        queries.language_predictions(spark, medium_data).join(docs_df, "doc_id")
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(rows) == docs_df.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
