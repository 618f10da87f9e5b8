"""Classify URLs against an arbitrarily large list of allow and block rules.

As in the Safe Browsing protocol, each URL is expanded into host-suffix/path-prefix expressions. These are equi-joined
with the rules on the first 32 bits of their SHA-256, and each match is verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.arrays import long_array
from tradeloom.llm.corpus import ascii_lower
from tradeloom.operators.joins import salted_join
from tradeloom.sources.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, after the first `://` and up to `/`, `?` or `#`. Empty if missing."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, after the host and up to `?` or `#`. Empty if missing."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def _with_digest(
    df: DataFrame, input_col: str, digest_col: str, prefix_digits: int
) -> DataFrame:
    prefix = F.conv(F.substring(digest_col, 1, prefix_digits), 16, 10).cast("bigint")
    return df.withColumn(digest_col, F.sha2(input_col, 256)).withColumn(
        "prefix", prefix
    )


def _distinct_rules(rules: DataFrame) -> DataFrame:
    """Normalise and deduplicate rules to one row per `rule` string, with its `host`, `path` and `blocks` flag."""
    blocks_sql = "CASE verdict WHEN 'block' THEN true WHEN 'allow' THEN false ELSE raise_error('not allow or block') END"
    return (
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .select(
            ascii_lower(F.col("host")).alias("host"),
            F.expr(
                "if(startswith(path, '/'), path, concat('/', nvl(path, ''))) AS path"
            ),
            F.expr(blocks_sql).alias("blocks"),
        )
        .groupBy("host", "path")
        .agg(F.bool_or("blocks").alias("blocks"))
        .withColumn("rule", F.concat("host", "path"))
    )


def _expand_url_expressions(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one `expression` row per combination of host suffix and path prefix.

    Only the host label counts and path lengths found in the rules are used. Their number is bounded by the length of
    the longest rule, which stops a very long URL from exploding into millions of rows.
    """
    label_counts, dir_lengths, other_lengths = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))",
        "collect_set(length(path)) FILTER (WHERE endswith(path, '/'))",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
    ).first()
    host, path = F.col("host"), F.col("path")
    host_suffixes = F.transform(
        long_array(label_counts),
        lambda count: F.call_function(
            "substring_index", host, F.lit("."), -count.cast("int")
        ),
    )
    prefix_lengths = F.array_union(
        F.filter(
            long_array(dir_lengths), lambda length: F.substring(path, length, 1) == "/"
        ),
        F.filter(long_array(other_lengths), lambda length: length <= F.length(path)),
    )
    return (
        parsed_urls.withColumn("suffix", F.explode(F.array_distinct(host_suffixes)))
        .withColumn("length", F.explode(prefix_lengths))
        .selectExpr("host", "path", "concat(suffix, left(path, length)) AS expression")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_digits: int = 8
) -> DataFrame:
    """Return each page's `page_id`, the `host` and `path` of its `url`, the best matching `rule`, and a `verdict`.

    `rules` has a `verdict` (allow or block), a `host` and a `path`. A rule matches its host and all subdomains if the
    URL's path starts with the rule's path, anchored at the root. The longest rule takes precedence; ties go to block
    rules, then to the longer host. Rules without a host or verdict are ignored. Unmatched URLs, including those that
    are null or lack `://`, get a null rule and the `default` verdict. The join key is the first `prefix_digits` hex
    digits of the digest. URLs are never truncated and duplicate rows are preserved. Other columns are ignored, and
    empty input gives an empty result.
    """
    hashed_rules = materialize(
        _with_digest(_distinct_rules(rules), "rule", "rule_digest", prefix_digits),
        "url-rules",
    )
    url = F.col("url").cast("string")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed_urls = materialize(parsed_urls, "addresses")
    expressions = _with_digest(
        _expand_url_expressions(parsed_urls, hashed_rules),
        "expression",
        "digest",
        prefix_digits,
    )
    ranked_rules = hashed_rules.selectExpr(
        "prefix",
        "rule_digest",
        "struct(length(rule) AS length, blocks, length(host) AS host_length, rule) AS ranked",
    )
    best_matches = (
        salted_join(expressions.drop("expression"), ranked_rules, "prefix")
        .groupBy("host", "path")
        .agg(F.expr("max(ranked) FILTER (WHERE digest = rule_digest) AS winner"))
    )
    verdict = (
        F.when(F.col("winner.blocks"), "block")
        .when(~F.col("winner.blocks"), "allow")
        .otherwise(default)
    )
    joined = salted_join(parsed_urls, best_matches, ["host", "path"], "left")
    return joined.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )
