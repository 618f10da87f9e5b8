import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from tradeloom.llm.arrays import group_hashes, window_hashes
from tradeloom.llm.tasks import part_slices
from tradeloom.llm.words import (
    Words,
    extract_alphanumeric_words,
    join_texts,
    split_on_whitespace,
)

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \n\x0b\u00a0日", max_size=60), max_size=6
)


def decode_words(words: Words) -> list[str]:
    return [
        words.raw[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_whitespace_split_matches_regex_and_only_equal_words_share_a_hash(texts):
    words = split_on_whitespace(join_texts(pa.array(texts, pa.string())))
    expected = [word for text in texts for word in split_words(text)]
    assert decode_words(words) == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * 40, *("a" * i + "b" + "a" * (39 - i) for i in range(40))]
    assert len(set(split_on_whitespace(join_texts(pa.array(variants))).hashes())) == 41


def test_alphanumeric_words_ignore_unicode_case_and_punctuation():
    assert decode_words(
        extract_alphanumeric_words(pa.array(["“ÉTÉ”—it's 42…Дом"]))
    ) == ["été", "it", "s", "42", "дом"]


def test_window_hash_is_order_sensitive_and_uses_only_given_offsets():
    hashes = window_hashes(np.array([5, 1, 7, 5, 2, 7, 7, 3, 5], np.uint64), [0, 2])
    assert hashes[0] == hashes[3] != hashes[6]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_group_hashes_matches_stable_sort_even_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    groups = group_hashes(hashes)
    assert groups.order.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert (
        groups.keys.tolist() == sorted(set(values))
        and groups.share_out(groups.keys).tolist() == values
    )


def test_part_slices_cover_all_rows_without_splitting_values():
    values = pa.array(["x" * 600, None, "y" * 5000, "", "z"])
    assert part_slices(values, 1000) == [slice(0, 3), slice(3, 4), slice(4, 5)]
    assert part_slices(values[:0]) == []
