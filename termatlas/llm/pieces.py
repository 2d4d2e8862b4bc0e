"""SentencePiece encoding and decoding, with token byte offsets into the original text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from termatlas.llm.batches import add_text_columns, lengths_to_offsets
from termatlas.llm.vocabulary import CachingEncoder, distribute_tokenizer


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full `text`, adding token `ids` and their byte offsets as `begins` and `ends`.

    The ids match the sentencepiece library's output, without BOS or EOS ids. Offsets are mapped back
    to the original text using the normalizer's alignment. If one character produces several pieces,
    the last spans the character and the others have empty spans. With `round_trip`, a `decoded`
    column matching the output of `decode_pieces` is added in the same pass.

    Null or empty text produces no ids. All rows are preserved, including duplicates, and existing
    columns with the same names are overwritten.
    """
    load_tokenizer = distribute_tokenizer(docs.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.Array]):
        tokenizer = load_tokenizer()
        encode = CachingEncoder(tokenizer)
        for texts in batches:
            normalized, alignments = tokenizer.align(texts)
            ids, row_offsets = encode(normalized)
            ids_by_text = np.split(ids, row_offsets[1:-1])
            byte_offsets = [
                alignment.take(lengths_to_offsets(tokenizer.widths(token_ids, text)))
                for token_ids, text, alignment in zip(
                    ids_by_text, normalized, alignments
                )
            ]
            begins = np.concatenate([offsets[:-1] for offsets in byte_offsets])
            ends = np.concatenate([offsets[1:] for offsets in byte_offsets])
            columns = [
                pa.ListArray.from_arrays(row_offsets, values)
                for values in (ids, begins, ends)
            ]
            if round_trip:
                columns.append(
                    [tokenizer.decode(token_ids) for token_ids in ids_by_text]
                )
            yield columns

    schema = "ids array<int>, begins array<int>, ends array<int>"
    return add_text_columns(
        docs, f"{schema}, decoded string" if round_trip else schema, encode_batches
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null ids are skipped, and null or empty arrays give ''."""
    load_tokenizer = distribute_tokenizer(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        for batch in batches:
            yield pa.array(
                [tokenizer.decode(ids.values.to_numpy()) for ids in batch], pa.string()
            )

    ids = coalesce(array_compact("ids"), array().cast("array<int>"))
    return encoded.withColumn("decoded", decode(ids))
