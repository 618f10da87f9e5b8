"""Exact similarity join for strings within Levenshtein distance two, without a cross join.

Each reference string is split into six segments. Two edits affect at most two segments, so a matching string
is identical outside them. A hash of the text outside those segments, the signature, serves as the join key.

Strings that differ in only one place, such as numbered funds, share a signature and create a hot key. Instead of
comparing them pairwise, the same matching is repeated on the two excluded segments within that signature.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import skew_join
from tradeloom.session import shuffle_partitions
from tradeloom.sources.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 6

# Signatures shared by more reference strings than this are refined in another pass instead of compared pairwise.
CROWD = 32

# Each cut holds two segment indexes, followed by each segment's length change relative to the reference string.
_PAIRS = list(combinations(range(SEGMENTS), 2))
_KNOWN_CUTS = [(first, second, 0, 0) for first, second in _PAIRS]
_PROBE_CUTS = [
    *((*pair, *deltas) for pair in _PAIRS for deltas in product((-1, 0, 1), repeat=2)),
    *(
        (first, SEGMENTS - 1, delta, 0)
        for first in range(SEGMENTS - 1)
        for delta in (-2, 2)
    ),
    *((0, SEGMENTS - 1, 0, delta) for delta in (-2, 2)),
]


def _signatures(df: DataFrame, cuts: list[tuple[int, int, int, int]]) -> DataFrame:
    """Apply every cut to `part`, keeping its two segments as the new `part` and hashing the rest into `signature`."""
    cuts_sql = ", ".join(f"struct{cut}" for cut in cuts)
    return (
        df.repartition(shuffle_partitions(df.sparkSession), "text", "signature")
        .selectExpr("*", "length(part) AS own_length")
        .selectExpr(
            "*",
            f"inline(array({cuts_sql})) AS (first, second, first_growth, second_growth)",
        )
        .selectExpr("*", "own_length - first_growth - second_growth AS known_length")
        .selectExpr(
            "*",
            f"int(known_length * first div {SEGMENTS}) AS start1",
            f"int(known_length * (first + 1) div {SEGMENTS}) + first_growth AS end1",
            f"int(known_length * second div {SEGMENTS}) + first_growth AS start2",
            f"int(known_length * (second + 1) div {SEGMENTS}) + first_growth + second_growth AS end2",
        )
        .filter("known_length >= 0 AND start1 <= end1 AND start2 <= end2")
        .selectExpr(
            "text",
            "known_length",
            """xxhash64(signature, known_length, first, second,
                        left(part, start1), substr(part, end1 + 1, start2 - end1), substr(part, end2 + 1)
               ) AS signature""",
            "substr(part, start1 + 1, end1 - start1) || substr(part, start2 + 1, end2 - start2) AS part",
        )
    )


def match_within_two_edits(probes: DataFrame, references: DataFrame) -> DataFrame:
    """Return all (`probe`, `known`) string pairs with an edit `distance` of at most two.

    Each input must have a single column of distinct strings. An edit inserts, deletes or replaces one code point.
    """
    probes, references = (
        df.toDF("text").selectExpr("text", "0L AS signature", "text AS part")
        for df in (probes, references)
    )
    candidates = None
    while True:
        probes, references = _signatures(probes, _PROBE_CUTS), _signatures(
            references, _KNOWN_CUTS
        )
        # With single-character segments, a shared signature almost guarantees a match, so refining would not help.
        signature_counts = (
            references.filter(f"known_length > {SEGMENTS}").groupBy("signature").count()
        )
        hot_keys = materialize(
            signature_counts.filter(f"count > {CROWD}").select("signature"), "crowded"
        )
        unskewed = skew_join(references, hot_keys, "signature", "left_anti").selectExpr(
            "signature", "text AS known"
        )
        # The merge hint prevents a broadcast: Spark's size estimate ignores the row explosion from the cuts.
        matches = skew_join(
            probes.selectExpr("signature", "text AS probe"),
            unskewed.hint("merge"),
            "signature",
        )
        candidates = matches if candidates is None else candidates.union(matches)
        if hot_keys.isEmpty():
            break
        probes, references = (
            materialize(
                skew_join(df, hot_keys, "signature", "left_semi").drop("known_length"),
                "parts",
            )
            for df in (probes, references)
        )
    distance = F.levenshtein("probe", "known", MAX_EDITS)
    return (
        candidates.select("probe", "known", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )
