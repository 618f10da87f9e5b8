"""Detect benchmark passages in training documents using spaced seeds, tolerating some word substitutions.

A seed hashes only the words selected by a mask. Document seeds are joined with benchmark seeds, and the context
around each hit is then compared position by position.

The masks are a lossless family (Kucherov, Noé and Roytberg, 2005): for any three mismatches in sixteen words, at least
one mask avoids them all. The result is therefore equivalent to an all-pairs comparison of windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import mix64, concat_ranges, pad_sequences, window_hashes
from tradeloom.llm.corpus import (
    document_key,
    wrap_with_document_key,
    text_hash,
    select_texts,
)
from tradeloom.llm.tasks import Columns, list_column, map_parts, materialize_large
from tradeloom.llm.words import extract_alphanumeric_words
from tradeloom.operators.joins import salted_join, skew_join
from tradeloom.sources.scratch import release

WINDOW_WORDS = 16
MIN_MATCHES = 13
SEED_MASKS = ("#######", "###-#-###", "###--#--###", "###--#-#---##")

# Bloom filter applied before the join: number of probes, bits per seed and maximum size (32 MiB).
_BLOOM_PROBES = 3
_BITS_PER_SEED = 128
_MOST_FILTER_BITS = 2**28

# Padding values for documents and benchmark items. They differ so that padding never counts as a match.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1


class _Seeds:
    """Word hashes for a batch of texts, padded so that no window spans two texts."""

    def __init__(self, texts: pa.Array, pad_value: int) -> None:
        words = extract_alphanumeric_words(texts)
        self.counts = words.counts
        self.padded, self.starts = pad_sequences(
            words.hashes(), words.counts, WINDOW_WORDS, pad_value
        )

    def of_mask(self, mask: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the seeds for `mask` and their offsets in `padded`."""
        offsets = concat_ranges(self.starts, np.maximum(self.counts - len(mask) + 1, 0))
        return (
            window_hashes(
                self.padded, [i for i, char in enumerate(mask) if char == "#"]
            )[offsets],
            offsets,
        )

    def describe(
        self, seeds_and_offsets: list[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, Columns]:
        """Return each seed's source row index, and columns with the seed, its word position and its context."""
        seeds, offsets = map(np.concatenate, zip(*seeds_and_offsets))
        row_indices = np.searchsorted(self.starts, offsets, "right") - 1
        context_hashes = self.padded[
            offsets[:, None] + np.arange(1 - WINDOW_WORDS, WINDOW_WORDS)
        ].view(np.int64)
        context = list_column(
            context_hashes.ravel(), np.full(len(offsets), 2 * WINDOW_WORDS - 1)
        )
        return row_indices, {
            "seed": seeds.view(np.int64),
            "position": offsets - self.starts[row_indices],
            "context": context,
        }


def _bloom_bit_index(seeds: np.ndarray, probe: int, bits: int) -> np.ndarray:
    return (
        (mix64(seeds + np.uint64(probe)) if probe else seeds) & np.uint64(bits - 1)
    ).view(np.int64)


def _extract_item_seeds(items: pa.RecordBatch) -> Columns:
    extractor = _Seeds(items["text"], _BEYOND_ITEM)
    row_indices, columns = extractor.describe(
        [extractor.of_mask(mask) for mask in SEED_MASKS]
    )
    return {
        "item_id": items["item_id"].take(row_indices),
        "needed": np.minimum(extractor.counts, MIN_MATCHES)[row_indices],
        **columns,
    }


def _compute_item_bloom_bits(bits: int, items: pa.RecordBatch) -> Columns:
    extractor = _Seeds(items["text"], _BEYOND_ITEM)
    seeds = np.concatenate([extractor.of_mask(mask)[0] for mask in SEED_MASKS])
    return {
        "bit": np.concatenate(
            [_bloom_bit_index(seeds, probe, bits) for probe in range(_BLOOM_PROBES)]
        )
    }


def _build_bloom_filter(items: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of all item seeds, as bytes. Reaching the size cap only raises the false positive rate."""
    bits = min(2 ** (_BITS_PER_SEED * (n_seeds + 1)).bit_length(), _MOST_FILTER_BITS)
    set_bits = map_parts(items, partial(_compute_item_bloom_bits, bits), "bit bigint")
    nonzero_words = set_bits.groupBy(F.expr("bit div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS value")
    )
    table = nonzero_words.toArrow()
    bitset = np.zeros(bits // 64, "<i8")
    bitset[table["word"].to_numpy()] = table["value"].to_numpy()
    return bitset.view(np.uint8)


def _find_candidate_seeds(bloom_filter: Broadcast, docs: pa.RecordBatch) -> Columns:
    extractor = _Seeds(docs["text"], _BEYOND_DOCUMENT)
    filter_bytes = bloom_filter.value
    candidates = []
    for mask in SEED_MASKS:
        seeds, offsets = extractor.of_mask(mask)
        for probe in range(_BLOOM_PROBES):
            bit_index = _bloom_bit_index(seeds, probe, 8 * len(filter_bytes))
            hit_indices = np.flatnonzero(
                (filter_bytes[bit_index >> 3] >> (bit_index & 7).astype(np.uint8)) & 1
            )
            seeds = seeds[hit_indices]
            offsets = offsets[hit_indices]
        candidates.append((seeds, offsets))
    row_indices, columns = extractor.describe(candidates)
    return {
        "doc_id": docs["doc_id"].take(row_indices),
        "text_hash": docs["text_hash"].take(row_indices),
        **columns,
    }


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping pair of document (`doc_id`, `text_hash`) and `benchmark` item (`item_id`).

    Texts overlap if at least 13 words match in an aligned 16-word window. An item of 7 to 12 words must match in
    full; shorter, empty or null texts never match. Case and punctuation are ignored.
    `matched_words` is the highest match count, and `first_hit` and `last_hit` are word positions in the document.
    """
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    seed_schema = "seed bigint, position bigint, context array<bigint>"
    seeds = materialize_large(
        map_parts(
            items, _extract_item_seeds, f"item_id bigint, needed bigint, {seed_schema}"
        ),
        "item-seeds",
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, seeds.count())
    )
    keyed_docs = select_texts(docs, text_hash=text_hash())
    hit_schema = f"doc_id bigint, text_hash bigint, {seed_schema}"
    hits = materialize_large(
        map_parts(keyed_docs, partial(_find_candidate_seeds, bloom_filter), hit_schema),
        "hits",
    )
    match_mask_sql = "aggregate(zip_with(context, item_context, (a, b) -> bigint(a = b)), 0L, (bits, bit) -> 2 * bits + bit)"
    match_counts_sql = f"transform(sequence(0, {WINDOW_WORDS - 1}), shift -> bit_count(shiftright(agreement, shift) % {2**WINDOW_WORDS}))"
    overlaps = (
        salted_join(
            hits,
            seeds.selectExpr("seed", "item_id", "needed", "context AS item_context"),
            "seed",
        )
        .withColumn("agreement", F.expr(match_mask_sql))
        .withColumn("matched", F.expr(f"array_max({match_counts_sql})"))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.expr("max(matched) FILTER (WHERE matched >= needed) AS matched_words"),
            F.expr("min(position) FILTER (WHERE matched >= needed) AS first_hit"),
            F.expr("max(position) FILTER (WHERE matched >= needed) AS last_hit"),
        )
    )
    overlaps = materialize_large(
        overlaps.filter("matched_words IS NOT NULL"), "overlaps"
    )
    release(seeds, hits)
    return overlaps


def _summarize_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Aggregate overlaps per contaminated `document`. The result is materialized so that Spark knows its size."""
    per_document = find_overlaps(docs, benchmark).groupBy(
        document_key(F.col("text_hash"))
    )
    best_match = F.expr("min(struct(-matched_words AS rank, item_id)) AS best")
    return materialize_large(
        per_document.agg(F.count("*").alias("n_items"), best_match), "findings"
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, overlap count `n_items`, best `item_id` and its `matched_words`.

    See `find_overlaps`. Ties are broken by the lowest item id.
    Texts are searched without truncation, duplicate rows are each searched, and other columns are ignored. An empty
    benchmark flags nothing, and empty `docs` returns no rows.
    """
    return salted_join(
        wrap_with_document_key(docs).drop("row"),
        _summarize_overlaps(docs, benchmark),
        "document",
        "left",
    ).selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.item_id",
        "nvl(-best.rank, 0) AS matched_words",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the full rows of `docs` that do not overlap any benchmark item. See `find_overlaps`."""
    return skew_join(
        wrap_with_document_key(docs),
        _summarize_overlaps(docs, benchmark),
        "document",
        "anti",
    ).select("row.*")
