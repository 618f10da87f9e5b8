import random
import re
from itertools import product

from tests.support import DuckDBRunner, assert_same_rows, create_df
from tradeloom.entities.queries import match_unknown_names
from tradeloom.operators import similarity

RNG = random.Random(11)


def bounded_edit_distance(left, right, max_edits=2):
    """Return the Levenshtein distance if it is at most `max_edits`, otherwise a value above that limit."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right:
        return len(left + right)
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return max_edits + 1
    return 1 + min(
        bounded_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def add_typos(text, alphabet):
    for _ in range(RNG.randrange(4)):
        pos = RNG.randrange(len(text) + 1)
        text = (
            text[:pos]
            + RNG.choice(["", RNG.choice(alphabet)])
            + text[pos + RNG.randrange(2) :]
        )
    return text


def assert_finds_all_pairs(spark, probes, references):
    matches_df = similarity.match_within_two_edits(
        *(create_df(spark, "text string", zip(texts)) for texts in (probes, references))
    )
    pairs = [
        (probe, text, bounded_edit_distance(probe, text))
        for probe, text in product(probes, references)
    ]
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= 2])


def test_fuzzy_match_handles_varied_lengths_and_unicode(spark):
    alphabet = "abcé𝒳"
    references = {
        "".join(RNG.choices(alphabet, k=length))
        for length in [*range(1, 30)] * 4 + [3000]
    }
    probes = {add_typos(text, alphabet) for text in sorted(references) * 5}
    probes |= {
        text[:pos] + insertion + text[pos + num_deleted :]
        for text in references
        if len(text) in (5, 13, 24)
        for pos in range(len(text) + 1)
        for insertion, num_deleted in (("", 2), ("zz", 0))
    }
    assert_finds_all_pairs(spark, probes - {""}, references)


def test_fuzzy_match_handles_skewed_signatures(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWD", 4)
    references = {
        f"commonumbrella{RNG.randrange(10**4):04d}creditfundlimited" for _ in range(200)
    }
    assert_finds_all_pairs(
        spark, {add_typos(text, "0123") for text in sorted(references)}, references
    )


def test_match_unknown_names_agrees_with_brute_force(spark, odd_book):
    def normalize(name):
        return re.sub(
            r"[A-Z]",
            lambda match: match[0].lower(),
            re.sub(r"[^A-Za-z0-9\x80-\U0010ffff]", "", name),
        )

    db = DuckDBRunner(odd_book)
    names = db.column(
        "SELECT DISTINCT legal_name FROM block_trades ANTI JOIN entity_master ON lei = block_lei"
    )
    unknown_names = [
        (name, normalize(name)) for name in names if name and normalize(name)
    ]
    master_rows = [
        (*row[:2], normalize(row[2]))
        for row in db.rows(
            "SELECT uid, lei, coalesce(legalname, '') FROM entity_master"
        )
    ]
    pairs = [
        (name, uid, lei, bounded_edit_distance(probe, reference))
        for name, probe in unknown_names
        for uid, lei, reference in master_rows
        if reference
    ]
    expected = [pair for pair in pairs if pair[3] <= 2]
    assert {pair[3] for pair in expected} == {0, 1, 2}
    assert_same_rows(match_unknown_names(spark, odd_book), expected)
