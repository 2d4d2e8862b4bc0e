"""Test token IDs, byte spans and decoding against the sentencepiece library on full texts."""

import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import SentencePieceProcessor

from termatlas.llm import pieces, queries
from termatlas.llm.tables import read_table
from termatlas.llm.token_counts import count_tokens
from termatlas.llm.vocabulary import (
    CachingEncoder,
    PieceTokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size, varint_bytes = len(payload), b""
    while size >= 0x80:
        size, varint_bytes = size >> 7, varint_bytes + bytes([size & 0x7F | 0x80])
    return bytes([field_number << 3 | 2]) + varint_bytes + bytes([size]) + payload


def with_normalization_rules(model, rule_name):
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return model + encode_protobuf_field(3, normalizer.serialized_normalizer_spec())


def build_tiny_model():
    """Build a model with no byte fallback and one user-defined symbol exempt from normalization."""
    piece_types = {"<unk>": 2, "Ⅻ": 4} | dict.fromkeys(
        ["▁", "a", "e", "n", "an", "▁an", "▁e"], 1
    )
    entries = (
        encode_protobuf_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", -1.0)
        + bytes([3 << 3, piece_type])
        for text, piece_type in piece_types.items()
    )
    return with_normalization_rules(
        b"".join(encode_protobuf_field(1, entry) for entry in entries), "nmt_nfkc"
    )


def generate_random_strings(count):
    rng = random.Random(1)
    alphabet = [*"  \n\t\raeEn.▁ﬁⅫ½¨\u0301\u00a0\u200b\x01ｶﾞ😀𝒳"]
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 14))) for _ in range(count)]


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.mark.parametrize("rules", ["own", "nmt_nfkc", "nfkc_cf", "tiny"])
def test_ids_spans_and_decoding_match_sentencepiece(spark, model_path, tmp_path, rules):
    model = Path(model_path).read_bytes()
    if rules != "own":
        model = (
            build_tiny_model()
            if rules == "tiny"
            else with_normalization_rules(model, rules)
        )
    (path := tmp_path / "pieces.model").write_bytes(model)
    processor = SentencePieceProcessor(model_proto=model)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1500),
        generate_text(1, 40),
        generate_text(1, 40),
    ]

    def build_expected_row(text):
        encoding = processor.encode((text or "").encode(), return_type="offset_mapping")
        begins, ends = zip(*encoding["offsets"]) if encoding["ids"] else ([], [])
        return text, encoding["ids"], begins, ends, processor.decode(encoding["ids"])

    docs_df = with_clashing_columns(create_documents_df(spark, texts))
    encoded_df = pieces.encode_pieces(docs_df, str(path), round_trip=True)
    actual_df = encoded_df.select("text", "ids", "begins", "ends", "decoded")
    assert_same_rows(actual_df, map(build_expected_row, texts))
    if rules == "tiny":
        counts_df = count_tokens(docs_df, str(path)).select("doc_id", "n_tokens")
        assert_same_rows(
            counts_df,
            [(i, len(build_expected_row(text)[1])) for i, text in enumerate(texts)],
        )


def test_long_text_round_trips_with_contiguous_spans(spark, model_path):
    text = generate_text(2, 200_000, "cc")
    encoded_df = pieces.encode_pieces(
        create_documents_df(spark, [text], [None]), model_path
    )
    (row,) = records(pieces.decode_pieces(encoded_df, model_path))
    assert row["decoded"] == text
    assert [0, *row["ends"]] == [*row["begins"], len(text.encode())]


def test_decoding_skips_missing_ids(spark, model_path):
    token_ids = SentencePieceProcessor(model_file=model_path).encode("kalo")
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([None, *token_ids],)], "ids array<int>"
    )
    decoded_df = pieces.decode_pieces(encoded_df, model_path).select("decoded")
    assert_same_rows(decoded_df, [("",), ("",), ("kalo",)])


def test_full_cache_does_not_change_token_ids(model_path):
    tokenizer = PieceTokenizer(Path(model_path).read_bytes())
    encoder = CachingEncoder(tokenizer, 100)
    processor = SentencePieceProcessor(model_file=model_path)
    for text in (generate_text(seed, 200) for seed in range(4)):
        assert encoder(tokenizer.normalize(pa.array([text])))[
            0
        ].tolist() == processor.encode(text)


def test_handles_empty_table(spark, model_path):
    assert (
        pieces.encode_pieces(create_documents_df(spark, []), model_path).collect() == []
    )


def test_sample_corpus_matches_sentencepiece(spark, small_data, model_path):
    processor = SentencePieceProcessor(model_file=model_path)

    def build_expected_row(doc):
        token_ids = processor.encode(doc["text"])
        texts = ",".join(map(str, token_ids)), processor.decode(token_ids)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        return doc["doc_id"], len(token_ids), *digests, len(doc["text"].encode())

    docs = records(read_table(spark, small_data, "documents"))
    assert_same_rows(
        queries.piece_round_trip(spark, small_data), map(build_expected_row, docs)
    )
