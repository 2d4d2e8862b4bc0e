"""Load tokenizer files and split text into pre-tokens that can be encoded independently.

A pre-token is a word plus its leading whitespace. Text is split only where the tokenizer definition
guarantees that no token spans the boundary, so the pre-tokens yield the same IDs as the full text.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from termatlas.llm.batches import flatten, lengths_to_offsets, to_binary_array
from termatlas.llm.normalizer import SPACE_MARK, Normalizer

# Per-task limit on the token ID cache, measured in bytes of pre-token text.
CACHE_BYTES = 8 * 2**20

_WORDS_AT_ONCE, _WORDS_PER_TEXT = 2000, 100
_ID_LISTS = pa.list_(pa.int32())

# Protobuf field numbers and piece types in a SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_SPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_USER_DEFINED, _BYTE = 4, 6
# Append to a model to clear its character map and disable the dummy prefix and space collapsing.
_NO_NORMALIZATION = bytes(
    [_NORMALIZER << 3 | 2, 6, _CHARACTER_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0]
    + [_SQUEEZE_SPACES << 3, 0]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceTokenizer:
    """Tokenizer backed by a SentencePiece `.model` file."""

    def __init__(self, model: bytes) -> None:
        fields = list(_parse_protobuf_fields(model))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        piece_texts = [piece[_PIECE_TEXT].replace(SPACE_MARK, b" ") for piece in pieces]
        piece_types = [piece.get(_PIECE_KIND) for piece in pieces]
        trainer_spec, normalizer_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if (
            trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normalizer_spec.get(_MARK_SPACES, 1)
            or b" " not in piece_texts
        ):
            raise ValueError(
                "The model must mark spaces, and do so at the start of a word"
            )

        self.normalizer = Normalizer(
            normalizer_spec.get(_CHARACTER_MAP, b""),
            bool(normalizer_spec.get(_ADD_PREFIX, 1)),
            bool(normalizer_spec.get(_SQUEEZE_SPACES, 1)),
            [
                text
                for text, kind in zip(piece_texts, piece_types)
                if kind == _USER_DEFINED
            ],
        )
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._plain = sentencepiece.SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION
        )
        self._has_bytes = bool(trainer_spec.get(_BYTE_FALLBACK))
        self._widths = np.array(
            [1 if k == _BYTE else len(t) for t, k in zip(piece_texts, piece_types)],
            "i4",
        )
        # Consecutive unknown characters merge into one token, so they are not safe separators.
        self.separators = [
            separator[0]
            for separator in (b" ", b"\n")
            if (self._has_bytes or separator in piece_texts)
            and not re.search(b"[^\0- ]" + separator, b"\0".join(piece_texts))
        ]

    def align(self, texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
        """Return the normalized texts and their alignments to the source texts."""
        data, alignments = zip(
            *map(self.normalizer, texts.cast(pa.large_binary()).to_pylist())
        )
        return (
            to_binary_array(
                np.concatenate(data), lengths_to_offsets(list(map(len, data)))
            ),
            alignments,
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        return self.align(texts)[0]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.array(self._plain.encode(words.to_pylist(), num_threads=1), _ID_LISTS)

    def widths(self, ids: np.ndarray, normalized: pa.Scalar) -> np.ndarray:
        """Return the number of bytes each token covers in the normalized text."""
        if self._has_bytes or self._plain.unk_id() not in ids:
            return self._widths.take(ids)
        pieces = self._plain.encode_as_pieces(normalized.as_py().decode())
        return np.array(
            [len(piece.encode().replace(SPACE_MARK, b" ")) for piece in pieces]
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._processor.decode(ids.tolist()) if len(ids) else ""


class JsonTokenizer:
    """Tokenizer backed by a `tokenizers` JSON file. Text is split only for byte-level models."""

    def __init__(self, definition: bytes) -> None:
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        spec = json.loads(definition)
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        model = spec["model"]
        added_tokens = spec.get("added_tokens", [])
        is_splittable = (
            spec.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
            and not any(
                t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
                for t in added_tokens
            )
        )
        self.separators = list(b" \n") if is_splittable else []
        # A byte-level vocabulary represents each byte as one character.
        widths = (
            {token_id: len(token) for token, token_id in model["vocab"].items()}
            if is_splittable
            else {}
        )
        widths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._widths = np.zeros(max(widths, default=0) + 1, np.int32)
        self._widths[list(widths)] = list(widths.values())

    def normalize(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words to amortize per-call overhead, then split the IDs by word."""
        data, offsets = flatten(words)
        is_chunk_boundary = ~_find_split_points(data, self.separators)[offsets]
        is_chunk_boundary[::_WORDS_PER_TEXT] = True
        ids = self._encode(to_binary_array(data, offsets[is_chunk_boundary]))
        if is_chunk_boundary.all():
            return ids
        token_offsets = lengths_to_offsets(self._widths.take(ids.values.to_numpy()))
        return pa.ListArray.from_arrays(token_offsets.searchsorted(offsets), ids.values)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


Tokenizer = PieceTokenizer | JsonTokenizer


def distribute_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast a tokenizer file and return a function that loads it on the executors."""
    file_broadcast = spark.sparkContext.broadcast(Path(path).read_bytes())
    tokenizer_cls = JsonTokenizer if path.endswith(".json") else PieceTokenizer
    return lambda: tokenizer_cls(file_broadcast.value)


def pre_tokenize(
    normalized: pa.Array, tokenizer: Tokenizer
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and the offsets that delimit each text within it."""
    data, offsets = flatten(normalized)
    is_split_point = _find_split_points(data, tokenizer.separators)
    is_split_point[offsets] = True
    split_points = np.flatnonzero(is_split_point)
    return to_binary_array(data, split_points), np.searchsorted(split_points, offsets)


class CachingEncoder:
    """Text encoder that caches IDs per pre-token and calls the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = tokenizer
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LISTS)

    def __call__(self, normalized: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets that delimit each text within it."""
        words, text_offsets = pre_tokenize(normalized, self._tokenizer)
        dict_encoded = words.dictionary_encode()
        cache_indices = lookup_word_indices(dict_encoded.dictionary, self._words)
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        known_words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays(
            [self._ids, encode_pre_tokens(new_words, self._tokenizer)]
        )

        num_cached = np.searchsorted(flatten(known_words)[1][1:], self._cache_bytes)
        self._words, self._ids = known_words[:num_cached], ids[:num_cached]
        encoded = ids.take(cache_indices.take(dict_encoded.indices.to_numpy()))
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]


def lookup_word_indices(
    distinct_words: pa.Array, known_words: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each distinct word in `known_words`, or -1 if it is missing."""
    # Build the hash table on the smaller side.
    matches = pc.index_in(known_words, distinct_words).fill_null(-1).to_numpy()
    indices = np.full(len(distinct_words), -1, np.int32)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def encode_pre_tokens(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Return the list of token IDs for each pre-token."""
    batches = (
        words[start : start + _WORDS_AT_ONCE]
        for start in range(0, len(words), _WORDS_AT_ONCE)
    )
    return pa.chunked_array(
        list(map(tokenizer.encode_words, batches)), _ID_LISTS
    ).combine_chunks()


def _find_split_points(data: np.ndarray, separators: list[int]) -> np.ndarray:
    """Return a mask over offsets 0..len(data), true where a separator follows non-whitespace."""
    # In UTF-8, non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    may_end_whitespace = data <= ord(" ")
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)

    is_split_point = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_split_point[1:-1] |= (data[1:] == separator) & ~may_end_whitespace[:-1]
    return is_split_point


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
