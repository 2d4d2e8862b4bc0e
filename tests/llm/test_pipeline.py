"""Test that the output of each corpus pipeline stage propagates to the next."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from termatlas.llm.queries import BYTE_TOKENIZER
from termatlas.llm.vocabulary import resolve_tokenizer_path
from termatlas.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records

CLEAN_TEXTS = [generate_text(seed, 400) for seed in range(40)]
# Synthetic spam.
LOW_QUALITY_TEXTS = [
    generate_text(seed, 200).replace(" ", "$$$ ") for seed in range(40, 52)
]
SHARED_PASSAGE = generate_text(60, 70)
PASSAGE_CONTEXTS = [
    (f"{generate_text(61, 300)} 1", f"2 {generate_text(62, 300)}"),
    (f"{generate_text(63, 300)} 3", "4 ka."),
]
TEXTS_WITH_SHARED_PASSAGE = [
    f"{prefix}{SHARED_PASSAGE}{suffix}" for prefix, suffix in PASSAGE_CONTEXTS
]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], CLEAN_TEXTS[1].replace(" ", "  ", 1)]
UNKNOWN_LANGUAGE_TEXTS = [None, "", "12 34", "日本語"]


def write_data(spark, output_dir, docs_df, labels):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, "labels", labels).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    known_lang_df = create_documents_df(
        spark,
        [
            *CLEAN_TEXTS,
            *LOW_QUALITY_TEXTS,
            *TEXTS_WITH_SHARED_PASSAGE,
            *DUPLICATE_TEXTS,
        ],
    )
    unknown_lang_df = create_documents_df(
        spark, UNKNOWN_LANGUAGE_TEXTS, [100, 101, 102, None], lang=None, source=None
    )
    docs_df = with_clashing_columns(
        known_lang_df.union(unknown_lang_df).union(known_lang_df.filter("doc_id = 2"))
    )
    labels = [(doc_id, int(doc_id < len(CLEAN_TEXTS)), 0) for doc_id in range(10, 50)]
    return write_data(spark, tmp_path_factory.mktemp("corpus"), docs_df, labels)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    final_texts = [
        *CLEAN_TEXTS,
        *(prefix + suffix for prefix, suffix in PASSAGE_CONTEXTS),
    ]
    expected_by_stage = [
        [
            *CLEAN_TEXTS,
            *LOW_QUALITY_TEXTS,
            *TEXTS_WITH_SHARED_PASSAGE,
            *DUPLICATE_TEXTS,
            CLEAN_TEXTS[2],
        ],
        [*CLEAN_TEXTS, *TEXTS_WITH_SHARED_PASSAGE, *DUPLICATE_TEXTS, CLEAN_TEXTS[2]],
        [*CLEAN_TEXTS, *TEXTS_WITH_SHARED_PASSAGE],
        final_texts,
    ]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes, name
        assert sorted(row["text"] for row in records(output_df)) == sorted(
            expected
        ), name
        docs_df = output_df


def test_packed_token_ids_decode_to_cleaned_texts(spark, data_dir):
    tokens_by_doc = {}
    for chunk in records(
        corpus_pipeline.run(spark, data_dir).orderBy("doc_id", "start")
    ):
        tokens_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    texts = [tokenizer.decode(token_ids[:-1]) for token_ids in tokens_by_doc.values()]
    assert texts == [
        *CLEAN_TEXTS,
        *(prefix + suffix for prefix, suffix in PASSAGE_CONTEXTS),
    ]


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, data_dir
):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [CLEAN_TEXTS[0], *UNKNOWN_LANGUAGE_TEXTS], lang=None)
    )
    filtered_df = corpus_pipeline.filter_languages(spark, docs_df, data_dir)
    assert_same_rows(filtered_df, docs_df.filter("doc_id IN (0, 4)"))


def test_quality_filter_with_single_class_labels_keeps_all_documents(spark, tmp_path):
    docs_df = create_documents_df(spark, [LOW_QUALITY_TEXTS[0], *CLEAN_TEXTS[:3]])
    input_dir = write_data(spark, tmp_path, docs_df, [(0, 0, 0)])
    assert_same_rows(corpus_pipeline.filter_quality(spark, docs_df, input_dir), docs_df)


def test_handles_empty_tables(spark, tmp_path):
    input_dir = write_data(spark, tmp_path, create_documents_df(spark, []), [])
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
