import os
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, corpus, random_words, random_text
from tests.support import assert_same_rows
from tradeloom.llm.hilbert import hilbert_keys
from tradeloom.llm.packing import assemble_sequences, pack_along_curve
from tradeloom.llm.queries import TOKENIZER_FILE, packed_pieces
from tradeloom.llm.tokenizing import WordEncoder, encoder_for

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u1680aZé日😀1.,!'|",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return WordEncoder(tokenizer, words=64, ids=1000)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_word_encoder_matches_tokenizer(tokenizer, forgetful_encoder, texts):
    token_ids, counts = forgetful_encoder.encode(pa.array(texts, pa.string()))
    expected = [encode_text(tokenizer, text) for text in texts]
    assert token_ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    normalizing_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = encoder_for(normalizing_tokenizer.to_str())
    assert not isinstance(encoder, WordEncoder)
    assert encoder.encode(pa.array(["Some  Text!"]))[0].tolist() == encode_text(
        normalizing_tokenizer, "Some  Text!"
    )


def test_packing_round_trips_every_document(spark, tokenizer):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, length))
        for doc_id, length in enumerate([*range(60), 30_000])
    ] + EDGE_CASE_ROWS
    pieces = pack_along_curve(corpus(spark, rows), tokenizer_file(), 70_000, 100)
    documents, position = [], 0
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 100
        ) and 0 < piece.length <= 100 - piece.offset
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    expected = [
        (doc_id, [*encode_text(tokenizer, text), 70_000]) for doc_id, text in rows
    ]
    assert_same_rows(
        documents,
        [(doc_id, len(token_ids), token_ids) for doc_id, token_ids in expected],
    )
    assert_same_rows(
        pack_along_curve(corpus(spark, rows[::-1], 1), tokenizer_file(), 70_000, 100),
        pieces,
    )

    sequences = assemble_sequences(pieces, -1, 100).orderBy("sequence_id").collect()
    packed_tokens = [
        token
        for sequence in sequences
        for token in sequence.input_ids[: sequence.n_tokens]
    ]
    assert packed_tokens == [
        token for *_, token_ids in documents for token in token_ids
    ]


@pytest.mark.parametrize(
    "documents, expected",
    [(0, []), (3, [[1, 1, 1, 0, 0, 0, 0, 0]]), (4, [[1, 1, 1, 1]])],
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, documents, expected):
    pieces = pack_along_curve(
        corpus(spark, [(1, "")] * documents), tokenizer_file(), 1, 8
    )
    assert [
        row.input_ids for row in assemble_sequences(pieces, 0, 8).collect()
    ] == expected


def test_packs_same_topic_documents_together(spark):
    rng = random.Random(1)
    topics = [random_words(rng, 25) for _ in range(10)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 10], k=200)))
        for doc_id in range(400)
    ]
    pieces = pack_along_curve(corpus(spark, rows), tokenizer_file(), 1).filter(
        "start = 0"
    )
    topic_order = [
        piece.doc_id % 10 for piece in pieces.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean([a == b for a, b in pairwise(topic_order)]) > 0.75


def test_query_checksums_cover_every_token_once(spark, sample_book, tokenizer):
    table = pq.read_table(f"{sample_book}/documents.parquet").to_pydict()
    tokens_by_doc = {
        doc_id: np.array([*encode_text(tokenizer, text), 1], "<u4")
        for doc_id, text in zip(table["doc_id"], table["text"])
    }
    packed_counts = Counter()
    for piece in packed_pieces(spark, sample_book).collect():
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][
                piece.start : piece.start + piece.length
            ].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
