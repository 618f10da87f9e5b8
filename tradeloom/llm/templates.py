"""Extract the main text of web pages by removing site templates.

Every element subtree is hashed, and the hashes are counted per host. A subtree that recurs on many of a host's
pages is treated as part of the template and removed. Frequency counts cannot detect boilerplate that varies between
pages, such as ads and comments, or boilerplate on hosts with very few pages. That content is removed only where
the markup identifies it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.corpus import sanitize_text
from tradeloom.llm.markup import UNMARKED, Page, compute_digest
from tradeloom.llm.tasks import Columns, map_parts, materialize_large
from tradeloom.llm.urls import url_host
from tradeloom.operators.joins import salted_join
from tradeloom.sources.scratch import release

_PARSED_COLUMN_TYPES = {
    "is_marked": "boolean",
    "article": "bigint",
    "blocks": "string",
    "digests": "array<bigint>",
    "firsts": "array<int>",
    "ends": "array<int>",
}


def _parse_page(source: str | None) -> tuple:
    """Parse a page into values for the `_PARSED_COLUMN_TYPES` columns.

    Each block becomes one line, which is empty if the markup places the block outside the article.
    """
    page = Page(source or "")
    scope = max(
        (block.scope for block in page.blocks if not block.is_furniture),
        default=UNMARKED,
    )
    blocks = [
        (
            ""
            if block.is_furniture
            or block.scope < scope
            or (block.is_links and scope == UNMARKED)
            else block.text
        )
        for block in page.blocks
    ]
    article_digest = compute_digest([text.encode() for text in blocks if text])
    subtree_columns = zip(*page.subtrees) if page.subtrees else ([], [], [])
    return scope != UNMARKED, article_digest, "\n".join(blocks), *subtree_columns


def _parse_pages(pages: pa.RecordBatch) -> Columns:
    parsed_columns = dict(
        zip(_PARSED_COLUMN_TYPES, zip(*map(_parse_page, pages["html"].to_pylist())))
    )
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "host": pages["host"],
        **parsed_columns,
    }


@dataclass(frozen=True)
class TemplateRemover:
    """Remove subtrees that appear on at least `least_pages` of a host's pages and at least a fraction `share` of them.

    If a page marks up its article, subtrees inside it must reach `share_in_article`, since authors also reuse lines.
    Pages are deduplicated by article before counting, so copies are not mistaken for a template.
    """

    least_pages: int = 4
    share: float = 0.4
    share_in_article: float = 0.8

    def _templates(self, parsed_df: DataFrame) -> DataFrame:
        """Build a `template` map per `host`, from subtree digest to the fraction of pages that contain it.

        Each map holds at most 1 / `share` times as many digests as an average page.
        """
        distinct_df = (
            parsed_df.filter("host <> ''")
            .groupBy("host", "article")
            .agg(F.max("digests").alias("digests"))
        )
        distinct_df = materialize_large(distinct_df, "distinct-pages")
        frequent_digests_df = (
            distinct_df.select(
                "host", F.explode(F.array_distinct("digests")).alias("digest")
            )
            .groupBy("host", "digest")
            .agg(F.count("*").alias("pages"))
            .filter(F.col("pages") >= self.least_pages)
        )
        templates_df = (
            salted_join(
                frequent_digests_df,
                distinct_df.groupBy("host").count(),
                "host",
                keys_from=distinct_df,
            )
            .withColumn("share", F.col("pages") / F.col("count"))
            .filter(F.col("share") >= min(self.share, self.share_in_article))
            .groupBy("host")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("digest", "share"))).alias(
                    "template"
                )
            )
        )
        templates_df = materialize_large(templates_df, "templates")
        release(distinct_df)
        return templates_df

    def _in_template(
        self, page: Mapping[str, Sequence], blocks: Sequence[str]
    ) -> list[int]:
        """Count the template subtrees that contain each block of a page."""
        shares = dict(page["template"] or ())
        threshold = self.share_in_article if page["is_marked"] else self.share
        cumulative_article_blocks = list(accumulate(map(bool, blocks), initial=0))
        deltas = [0] * (len(blocks) + 1)
        for digest, start, end in zip(page["digests"], page["firsts"], page["ends"]):
            in_article = (
                cumulative_article_blocks[end] > cumulative_article_blocks[start]
            )
            if shares.get(digest, -1) >= (threshold if in_article else self.share):
                deltas[start] += 1
                deltas[end] -= 1
        return list(accumulate(deltas[:-1]))

    def _remove(self, pages: pa.RecordBatch) -> Columns:
        main_texts, removed_counts = [], []
        for page in pages.drop_columns(["page_id", "url"]).to_pylist():
            blocks = page["blocks"].split("\n")
            template_counts = self._in_template(page, blocks)
            main_texts.append(
                "\n".join(
                    text
                    for text, count in zip(blocks, template_counts)
                    if text and not count
                )
            )
            removed_counts.append(sum(map(bool, template_counts)))
        return {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": main_texts,
            "template_blocks": removed_counts,
        }

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return each page's `page_id`, `url`, the main `text` of its `html`, and the count of `template_blocks` removed.

        Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
        by newlines in page order. The text is empty if the HTML is null or has no article. A page whose URL has no
        host has no site template, so only its markup is used. Pages are never truncated, and duplicate rows are
        preserved. Other columns are ignored, and empty input gives an empty result.
        """
        typed_df = pages.select(
            F.col("page_id").cast("bigint"),
            F.col("url").cast("string"),
            sanitize_text(F.col("html")).alias("html"),
        )
        schema = ", ".join(
            [
                "page_id bigint, url string, host string",
                *map(" ".join, _PARSED_COLUMN_TYPES.items()),
            ]
        )
        parsed_df = materialize_large(
            map_parts(
                typed_df.withColumn("host", url_host(F.col("url"))),
                _parse_pages,
                schema,
                by="html",
            ),
            "pages",
        )
        joined_df = salted_join(
            parsed_df, self._templates(parsed_df), "host", "left", spread_by=["page_id"]
        )
        schema = "page_id bigint, url string, text string, template_blocks bigint"
        return map_parts(
            joined_df.drop("host", "article"), self._remove, schema, by="blocks"
        )
