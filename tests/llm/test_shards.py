import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import corpus, random_text, split_words
from tests.support import assert_same_rows
from tradeloom.llm import shards as sharding
from tradeloom.llm.arrays import group_hashes
from tradeloom.llm.corpus import select_texts
from tradeloom.llm.tasks import list_column
from tradeloom.llm.words import join_texts, split_on_whitespace


@pytest.mark.parametrize(
    "most_senders", [1000, 8, 3], ids=["directly", "relayed once", "relayed more often"]
)
def test_maps_each_word_to_its_global_count(spark, monkeypatch, most_senders):
    def count_words(shard):
        groups = group_hashes(split_on_whitespace(join_texts(shard["text"])).hashes())
        return groups.keys, np.column_stack([groups.sizes, -(2**40) * groups.sizes])

    def lookup_global_counts(shard, totals):
        words = split_on_whitespace(join_texts(shard["text"]))
        counts = group_hashes(words.hashes()).share_out(totals[1::2] // -(2**40))
        return {"doc_id": shard["doc_id"], "counts": list_column(counts, words.counts)}

    monkeypatch.setattr(sharding, "MOST_SENDERS", most_senders)
    rng = random.Random(0)
    rows = [
        (doc_id, f"hot {random_text(rng, 60)} hot" if doc_id % 4 else None)
        for doc_id in range(100)
    ]
    expected = Counter(word for _, text in rows for word in split_words(text))

    shards = sharding.Shards(select_texts(corpus(spark, rows)), shard_bytes=1500)
    totals_df = shards.tally(count_words)
    assert shards.count > 9
    assert totals_df.agg(F.sum("grand_total"), F.sum("keys_in_use")).first() == (
        expected.total(),
        len(expected),
    )
    assert_same_rows(
        shards.apply(
            lookup_global_counts, "doc_id bigint, counts array<bigint>", [totals_df]
        ),
        [
            (doc_id, [expected[word] for word in split_words(text)])
            for doc_id, text in rows
        ],
    )
