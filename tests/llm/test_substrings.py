import random

import numpy as np
import pyarrow as pa

from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text
from tests.support import assert_same_rows
from tradeloom.llm.substrings import (
    EDGE_WORDS,
    LONGEST_CHUNK,
    Chunks,
    gear_hashes,
    remove_repeated_passages,
)


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 300).astype(np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 4) + int(gear_hashes(np.array([byte]))[0])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_and_insertion_changes_only_nearby_chunks():
    text = random_text(random.Random(0), 2000)
    before = Chunks(pa.array([text]))
    after = Chunks(pa.array(["other", f"{text[:5000]} put in {text[5000:]}"]))
    assert (
        b"".join(
            before.raw[start:end] for start, end in zip(before.starts, before.ends)
        ).decode()
        == text
    )
    assert before.words.max() <= LONGEST_CHUNK
    assert 1 <= len(set(before.digests) - set(after.digests)) <= 6


def test_removes_duplicate_passages_over_fifty_words_and_keeps_short_ones(spark):
    rng, rows = random.Random(1), []
    for i in range(300):
        passage = random_text(rng, 51 if i % 2 else 31)
        rows.append((i, f"{random_text(rng, 40)} {passage} é {random_text(rng, 30)}"))
        reformatted = passage.upper().replace(" ", "\n", 3)
        rows.append(
            (
                1000 + i,
                f"ü {random_text(rng, i % 17)} ü {reformatted} ß {random_text(rng, i % 5)}",
            )
        )
    results = {
        row.doc_id: row
        for row in remove_repeated_passages(
            corpus(spark, rows), shard_bytes=20_000
        ).collect()
    }
    for doc_id, text in rows:
        row, original = results[doc_id], text.encode()
        assert (row.repeated_bytes > 0) == (doc_id % 2 == 1)
        if doc_id < 1000 or doc_id % 2 == 0:
            assert (
                row.text == text and row.removed_spans == [] and row.removed_bytes == 0
            )
        else:
            [(start, end)] = row.removed_spans
            assert (
                row.text.encode() == original[:start] + original[end:]
                and row.removed_bytes == end - start
            )
            assert len(original[start:end].split()) >= 51 - EDGE_WORDS
            assert (
                " ".join(original[start:end].decode().lower().split())
                in results[doc_id - 1000].text
            )


def test_deduplicates_within_document_and_in_unspaced_and_long_texts(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 200_000)
    passage = random_text(rng, 80)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(100))
    rows = [
        (1, long_text),
        (None, long_text),
        (2, f"{passage} again {passage}"),
        (3, cjk_text),
        (4, cjk_text),
    ]
    text_by_id = dict(
        remove_repeated_passages(corpus(spark, rows)).select("doc_id", "text").collect()
    )
    assert (
        text_by_id[1] == long_text
        and text_by_id[3] == cjk_text
        and text_by_id[None] == text_by_id[4] == ""
    )
    assert (
        text_by_id[2].startswith(f"{passage} again")
        and len(text_by_id[2].split()) <= 81 + EDGE_WORDS
    )


def test_preserves_edge_case_rows(spark):
    duplicate_rows = [(5, random_text(random.Random(3), 90))] * 2
    for rows in (EDGE_CASE_ROWS + duplicate_rows, EDGE_CASE_ROWS[:2], []):
        result_df = remove_repeated_passages(corpus(spark, rows)).select(
            "doc_id", "text"
        )
        assert_same_rows(result_df, [(doc_id, text or "") for doc_id, text in rows])
