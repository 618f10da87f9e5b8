"""Pack documents into training sequences so that similar documents are adjacent.

Each document's hashed bag of tokens is projected to a low-dimensional space and mapped to a Hilbert curve key.
The documents are range-sorted by this key, concatenated and split into sequences, so only the final sequence
can be partially filled. Each text is tokenized once, and its token ids are shuffled once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    random_table,
    concat_ranges,
)
from tradeloom.llm.corpus import text_hash, select_texts
from tradeloom.llm.hilbert import hilbert_keys
from tradeloom.llm.tasks import (
    Columns,
    binary_column,
    binary_values,
    list_column,
    map_parts,
    materialize_large,
)
from tradeloom.llm.tokenizing import encoder_for, id_type
from tradeloom.operators.ordering import running_totals

FEATURE_BITS = 10
DIMENSIONS = 6
CURVE_BITS = 10

_PROJECTION_MATRIX = np.where(
    random_table(DIMENSIONS << FEATURE_BITS) & 1, 1.0, -1.0
).reshape(-1, DIMENSIONS)
_FIBONACCI_MULTIPLIER = np.uint32(2654435769)


def compute_curve_keys(token_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from concatenated 32-bit token ids and per-document token counts."""
    feature_idx = (token_ids * _FIBONACCI_MULTIPLIER) >> (32 - FEATURE_BITS)
    flat_idx = np.repeat(np.arange(len(counts)) << FEATURE_BITS, counts) + feature_idx
    frequencies = np.bincount(flat_idx, minlength=len(counts) << FEATURE_BITS).reshape(
        len(counts), -1
    )
    # Integer weights sum exactly, so a key does not depend on the other rows in its batch.
    vectors = np.rint(4 * np.sqrt(frequencies))
    points = (
        vectors
        @ _PROJECTION_MATRIX
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
    # The coordinates are approximately normal, so this sigmoid makes them approximately uniform on [0, 1].
    uniform_points = 1 / (1 + np.exp(-1.7 * points))
    return hilbert_keys(
        (uniform_points * (2**CURVE_BITS - 1)).astype(np.int64), CURVE_BITS
    )


def _tokenize(
    definition: Broadcast, stored_as: str, end_id: int, docs: pa.RecordBatch
) -> Columns:
    token_ids, counts = encoder_for(definition.value).encode(docs["text"])
    terminated_ids = np.insert(token_ids.astype(stored_as), np.cumsum(counts), end_id)
    return {
        "doc_id": docs["doc_id"],
        "text_hash": docs["text_hash"],
        "curve_key": compute_curve_keys(token_ids, counts),
        "doc_tokens": counts + 1,
        "ids": binary_column(terminated_ids, lengths_to_offsets(counts + 1)),
    }


def _split_at_sequence_boundaries(
    stored_as: str, sequence_length: int, docs: pa.RecordBatch
) -> Columns:
    """Split each document at sequence boundaries. `tokens_so_far` is the document's global end offset."""
    ends = docs["tokens_so_far"].to_numpy()
    starts = ends - docs["doc_tokens"].to_numpy()
    piece_counts = (ends - 1) // sequence_length - starts // sequence_length + 1
    doc_idx = segment_ids(piece_counts)
    sequence_ids = concat_ranges(starts // sequence_length, piece_counts)
    piece_starts = np.maximum(starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(ends[doc_idx], (sequence_ids + 1) * sequence_length) - piece_starts
    )
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "start": piece_starts - starts[doc_idx],
        "length": lengths,
        "doc_tokens": docs["doc_tokens"].take(doc_idx),
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_length,
        "curve_key": docs["curve_key"].take(doc_idx),
        "ids": binary_column(
            binary_values(docs["ids"], stored_as).astype("<u4"),
            lengths_to_offsets(lengths),
        ),
    }


def pack_along_curve(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents, append `end_id` to each and pack them into sequences. Return one row per document piece.

    Each piece has `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens` and `curve_key`,
    `sequence_id`, its `offset` in that sequence, and its `ids` as little-endian uint32. Every token belongs to
    exactly one piece. A null or empty text yields only `end_id`, and duplicate rows are packed separately. Documents
    with the same key are ordered by id. Executors do not need access to `tokenizer_file`.
    Long texts span as many sequences as needed. Other columns are ignored, and empty input gives an empty result.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds a token or more")
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    stored_as = id_type(tokenizer, end_id)
    tokenized_df = map_parts(
        select_texts(docs, text_hash=text_hash()),
        partial(_tokenize, definition, stored_as, end_id),
        "doc_id bigint, text_hash bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )
    tokenized_df = materialize_large(
        tokenized_df.withColumn("row", F.monotonically_increasing_id()), "tokens"
    )
    sort_keys = ["curve_key", "doc_id", "text_hash", "row"]
    offsets_df, _ = running_totals(
        tokenized_df.drop("ids"), sort_keys, tokens_so_far=F.col("doc_tokens")
    )
    bigint_columns = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    ]
    schema = ", ".join([*(f"{name} bigint" for name in bigint_columns), "ids binary"])
    joined_df = offsets_df.join(tokenized_df.select("row", "ids"), "row")
    return map_parts(
        joined_df,
        partial(_split_at_sequence_boundaries, stored_as, sequence_length),
        schema,
        by="ids",
    )


def _padded(sequence_length: int, pad_id: int, sequences: pa.RecordBatch) -> Columns:
    token_ids = binary_values(sequences["ids"], "<u4")
    lengths = sequences["n_tokens"].to_numpy()
    padded_lengths = np.where(np.bitwise_count(lengths) == 1, lengths, sequence_length)
    padded = np.full(padded_lengths.sum(), pad_id, np.int32)
    padded[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], lengths)] = token_ids
    passthrough_columns = {
        name: sequences[name]
        for name in ("sequence_id", "n_tokens", "doc_ids", "offsets")
    }
    return {**passthrough_columns, "input_ids": list_column(padded, padded_lengths)}


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with `input_ids`, unpadded `n_tokens`, and its pieces' `doc_ids` and `offsets`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences_df = (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )
    schema = "sequence_id bigint, input_ids array<int>, n_tokens bigint, doc_ids array<bigint>, offsets array<bigint>"
    return map_parts(
        sequences_df, partial(_padded, sequence_length, pad_id), schema, by="ids"
    )
