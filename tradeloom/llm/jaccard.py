"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: sort each document's shingles by ascending document frequency. Two similar sets must share a
   shingle among their first few, the prefix. Most prefixes contain only unique shingles and are pruned here.
2. Documents with the same size and the same non-unique shingles have the same matches, so they are collapsed into
   one equivalence class.
3. Classes are joined on their prefix shingles. Shingles with the same minimum class id form a block, so each set
   is shuffled once per block rather than once per shingle. Large blocks are split into tiles of bounded size.
4. Each pair is filtered and verified only in the tile of its rarest common shingle. A tile emits a link count and
   one spanning edge per class, never the full list of pairs.
5. Unless link counts are requested, a large block is first compared with one stripe of its own members. This
   connects most of them into one component, and pairs within that component can be skipped.

Shingles are compared by 56-bit hashes, and classes by 128-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrays import (
    lengths_to_offsets,
    changes,
    group_hashes,
    mix64,
    segment_ids,
    concat_ranges,
    pad_sequences,
    window_hashes,
)
from tradeloom.llm.corpus import filter_by_document_keys, text_hash, select_texts
from tradeloom.llm.shards import SHARD_BYTES, Shards
from tradeloom.llm.tasks import (
    Columns,
    binary_column,
    list_column,
    map_groups,
    materialize_large,
)
from tradeloom.llm.tiles import Tile, min_overlap, label_components
from tradeloom.llm.words import join_texts, split_on_whitespace
from tradeloom.operators.graphs import connected_components
from tradeloom.operators.joins import salted_join, skew_join
from tradeloom.session import shuffle_partitions
from tradeloom.sources.scratch import release

_DOCUMENT_SCHEMA = "doc_id bigint, text_hash bigint, size bigint, may_link boolean, class binary, shared array<bigint>"


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.selectExpr("node AS a", "leader AS b"))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words is one
    shingle. Null, empty and blank texts have no shingles and never match. Each row is a separate document, regardless
    of its id. Texts are compared without truncation. Other columns are ignored, and empty input returns no rows.

    A stripe holds about `stripe_sets` sets or `stripe_shingles` shingles, and a tile holds two stripes. These sizes
    and `shard_bytes` bound per-task memory and do not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    stripe_sets: int = 100
    stripe_shingles: int = 400_000
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word or more, and the threshold must be above 0 and at most 1"
            )

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each row.

        `component_id` is the smallest id in the row's connected component, and is null only if all those ids are null.
        `count_links` adds `n_links`, the number of rows directly linked to the row. This requires verifying every pair
        in a cluster of distinct near-duplicates.
        """
        columns = [
            "doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            *["n_links"] * count_links,
        ]
        return self._linked_documents(docs, count_links).selectExpr(*columns)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the first row of each component, with all its columns. Duplicate rows are returned only once."""
        is_first = "doc_id <=> first.doc_id AND text_hash = first.text_hash"
        return filter_by_document_keys(
            docs, self._linked_documents(docs, count_links=False).filter(is_first)
        )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _shingles(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's distinct shingle hashes and their row indices, sorted by hash."""
        words = split_on_whitespace(join_texts(shard["text"]))
        padded, starts = pad_sequences(
            words.hashes(), words.counts, self.shingle_words - 1
        )
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.sign(words.counts)
        )
        groups = group_hashes(
            window_hashes(padded, range(self.shingle_words))[
                concat_ranges(starts, counts)
            ]
        )
        shingles = np.repeat(groups.keys, groups.sizes)
        row_ids = segment_ids(counts)[groups.order]
        is_distinct = changes(shingles) | changes(row_ids)
        return shingles[is_distinct], row_ids[is_distinct]

    def _document_frequencies(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = self._shingles(shard)
        starts = np.flatnonzero(changes(shingles))
        return shingles[starts], np.diff(starts, append=len(shingles))

    def _rare_first(self, shard: pa.Table, frequencies: np.ndarray) -> Columns:
        """Return each document's size and, if it has enough to match, its non-unique shingles as sorted tokens."""
        shingles, row_ids = self._shingles(shard)
        doc_freq = frequencies[np.cumsum(changes(shingles)) - 1]
        sizes = np.bincount(row_ids, minlength=len(shard))
        num_shared = np.bincount(row_ids[doc_freq > 1], minlength=len(shard))
        is_candidate = (sizes > 0) & (num_shared >= min_overlap(sizes, self._share))
        shared_indices = np.flatnonzero((doc_freq > 1) & is_candidate[row_ids])
        # A token's high bits hold its shingle's document frequency on a log scale, with three bins per doubling.
        freq_bins = np.minimum(
            np.frexp(doc_freq[shared_indices].astype(np.float64) ** 3)[1], 127
        ).astype(np.uint64)
        tokens = (freq_bins << 56) | (shingles[shared_indices] >> 8)
        tokens = tokens[np.lexsort((tokens, row_ids[shared_indices]))]
        lengths = num_shared * is_candidate
        digests = np.zeros((len(shard), 3), np.uint64)
        starts = lengths_to_offsets(lengths)[:-1]
        digests[:, 0] = sizes
        digests[is_candidate, 1:] = np.add.reduceat(
            mix64(np.column_stack([tokens, ~tokens])), starts[is_candidate]
        )
        return {
            "doc_id": shard["doc_id"],
            "text_hash": shard["text_hash"],
            "size": sizes,
            "may_link": is_candidate,
            "class": binary_column(digests, np.arange(len(shard) + 1)),
            "shared": list_column(tokens.view(np.int64), lengths),
        }

    def _documents(self, docs: DataFrame) -> DataFrame:
        shards = Shards(select_texts(docs, text_hash=text_hash()), self.shard_bytes)
        frequencies = shards.tally(self._document_frequencies)
        documents = materialize_large(
            shards.apply(self._rare_first, _DOCUMENT_SCHEMA, [frequencies]), "shingles"
        )
        release(shards.table, frequencies)
        return documents

    def _block_members(self, classes: DataFrame) -> DataFrame:
        """Join on prefix tokens, and return the classes in each `block` with their `tokens` for that block."""
        numerator, denominator = self._share.as_integer_ratio()
        prefix = f"slice(shared, 1, int(length - (size * {numerator} + {denominator - 1}) div {denominator} + 1))"
        # Positional filter: the tokens remaining from a position put an upper bound on the size of a matching set.
        max_match_size = F.expr(
            f"(length - position) * {numerator + denominator} div {numerator} - size"
        )
        postings = classes.selectExpr(
            "node", "size", "length", f"posexplode({prefix}) AS (position, token)"
        )
        postings = postings.withColumn("reach", max_match_size).drop("position")
        token_stats = (
            postings.groupBy("token")
            .agg(
                *map(
                    F.expr,
                    [
                        "count(*) AS n",
                        "min(node) AS block",
                        "min(size) AS least",
                        "max(reach) AS most",
                    ],
                )
            )
            .filter("n > 1 AND least <= most")
        )
        return (
            salted_join(
                postings,
                token_stats,
                "token",
                where=F.expr("least <= reach AND size <= most"),
            )
            .groupBy("block", "node", "length")
            .agg(F.collect_list("token").alias("tokens"))
        )

    def _stripes(self, condition: str) -> Column:
        """Return the number of stripes needed for the block members that satisfy the SQL `condition`."""
        num_sets = F.expr(f"count_if({condition})")
        num_shingles = F.expr(f"sum(if({condition}, length, 0))")
        return F.ceil(
            F.greatest(num_sets / self.stripe_sets, num_shingles / self.stripe_shingles)
        )

    def _compare(self, classes: DataFrame, members: DataFrame) -> DataFrame:
        """Compare each block's members, skipping pairs where both are `passive`, and return `_tile_summary` rows."""
        blocks = members.groupBy("block").agg(
            F.count("*").alias("n"),
            self._stripes("NOT passive").alias("active"),
            self._stripes("passive").alias("idle"),
        )
        striped = salted_join(
            members, blocks.filter("n > 1 AND active > 0"), "block"
        ).withColumn(
            "stripe",
            F.expr(
                "if(passive, active + pmod(xxhash64(node), idle), pmod(xxhash64(node), active))"
            ),
        )
        tiles = (
            skew_join(
                striped, classes.select("node", "size", "copies", "shared"), "node"
            )
            .selectExpr(
                "*", "explode(sequence(0, active + if(passive, 0, idle) - 1)) AS other"
            )
            .selectExpr(
                "*", "least(stripe, other) AS low", "greatest(stripe, other) AS high"
            )
            .select(
                "block",
                "low",
                "high",
                "stripe",
                "node",
                "size",
                "copies",
                "tokens",
                "shared",
            )
            # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce these partitions.
            .repartition(
                shuffle_partitions(classes.sparkSession), "block", "low", "high"
            )
            .groupBy("block", "low", "high")
        )
        return materialize_large(
            map_groups(
                tiles, self._tile_summary, "node bigint, leader bigint, links bigint"
            ),
            "links",
        )

    def _compare_until_connected(
        self, classes: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Like `_compare`, but skip pairs in a large block that are already known to be connected."""
        # A member with few unique shingles has the most prefix tokens in the block, and matches the most other members.
        central_node = F.expr("max_by(node, struct(size(tokens), node)) AS central")
        blocks = members.groupBy("block").agg(
            self._stripes("true").alias("stripes"), central_node
        )
        is_passive = F.expr(
            "node <> central AND pmod(hash(node), stripes) > 0 AS passive"
        )
        sampled = materialize_large(
            salted_join(members, blocks, "block").select(*members.columns, is_passive),
            "sampled",
        )
        edges = self._compare(classes, sampled)
        passive_members = sampled.filter("passive")
        if passive_members.isEmpty():
            return edges
        labelled = materialize_large(
            skew_join(passive_members, _find_components(edges), "node", "left"),
            "labelled",
        )
        sizes = (
            labelled.filter("component IS NOT NULL")
            .groupBy("block", "component")
            .count()
        )
        largest = sizes.groupBy("block").agg(
            F.max_by("component", F.struct("count", "component")).alias("largest")
        )
        in_largest = F.expr("nvl(component = largest, false)")
        remaining = salted_join(labelled, largest, "block", "left").withColumn(
            "passive", in_largest
        )
        return edges.union(
            self._compare(classes, materialize_large(remaining, "remaining"))
        )

    def _tile_summary(self, rows: pa.Table) -> Columns:
        """Return the linked document count and component representative for each linked class in a tile."""
        src, dst = Tile(rows, self._share).links()
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        degrees = (
            np.bincount(src, copies[dst], len(rows))
            + np.bincount(dst, copies[src], len(rows))
        ).astype(np.int64)
        representatives = nodes[label_components(len(rows), src, dst)]
        is_linked = degrees > 0
        return {
            "node": nodes[is_linked],
            "leader": representatives[is_linked],
            "links": degrees[is_linked],
        }

    def _linked_classes(self, documents: DataFrame, count_links: bool) -> DataFrame:
        """Return each linked `class` with the number of links found and its `component_first` document."""
        grouped = documents.groupBy("class", "size").agg(
            F.count("*").alias("copies"),
            F.min("first").alias("first"),
            F.first("shared").alias("shared"),
        )
        with_node_ids = grouped.selectExpr(
            "*",
            "bigint(size(shared)) AS length",
            "monotonically_increasing_id() AS node",
        )
        classes = materialize_large(with_node_ids, "classes")
        members = materialize_large(self._block_members(classes), "blocks")
        if count_links:
            edges = self._compare(classes, members.withColumn("passive", F.lit(False)))
        else:
            edges = self._compare_until_connected(classes, members)
        numerator, denominator = self._share.as_integer_ratio()
        intra_class_links = f"if(length * {numerator + denominator} >= 2 * size * {numerator}, copies - 1, 0)"
        linked = (
            classes.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(_find_components(edges), "node", "left")
            .selectExpr(
                "class",
                "first",
                "nvl(component, node) AS component",
                f"nvl(links, 0) + {intra_class_links} AS n_links",
            )
        )
        linked = materialize_large(linked.filter("n_links > 0"), "linked")
        release(classes, members)
        canonical_docs = linked.groupBy("component").agg(
            F.min("first").alias("component_first")
        )
        return salted_join(linked.drop("first"), canonical_docs, "component").drop(
            "component"
        )

    def _linked_documents(self, docs: DataFrame, count_links: bool) -> DataFrame:
        sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
        documents = self._documents(docs).withColumn("first", sort_key)
        linked = self._linked_classes(documents.filter("may_link"), count_links)
        doc_metadata = documents.drop("shared")
        return (
            salted_join(doc_metadata.filter("may_link"), linked, "class", "left")
            .unionByName(doc_metadata.filter("NOT may_link"), allowMissingColumns=True)
            .fillna({"n_links": 0})
            .selectExpr(
                "doc_id",
                "text_hash",
                "size",
                "nvl(component_first, first) AS first",
                "n_links",
            )
        )
