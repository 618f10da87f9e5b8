import random
import re

import pytest

from tests.llm.support import ascii_lower, assert_matches_sql, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from tradeloom.llm.queries import URL_RULES, url_verdicts
from tradeloom.llm.urls import classify_urls, rule_table

RULE_COLUMNS = "verdict string, host string, path string"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", rows)
    )


def test_classifies_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/b" * 20_000
    cases = {
        "HTTP://WWW.Example.NET/en/A?x=/de/": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "x://net/#/en/": ("net", "/", "net/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/\né": ("É.org", "/fr/\né", "org/fr/", "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    classified_df = classify_urls(
        create_pages_df(spark, rows), rule_table(spark, URL_RULES)
    )
    assert_same_rows(classified_df, [(page_id, *cases[url]) for page_id, url in rows])


@pytest.mark.parametrize("prefix_digits", [1, 8])
def test_large_rule_set_matches_brute_force_despite_prefix_collisions(
    spark, like_a_cluster, prefix_digits
):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "B", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(150)
    ]
    rows = [
        (page_id, "http://" + "".join(random_host_and_path())) for page_id in range(500)
    ]
    expected = []
    for page_id, url in rows:
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(h + p), verdict == "block", len(h), ascii_lower(h) + p, verdict)
            for verdict, h, p in rules
            if ascii_lower(f".{host}").endswith(ascii_lower(f".{h}"))
            and path.startswith(p)
        ]
        expected.append(
            (
                page_id,
                ascii_lower(host),
                path,
                *max(matching_rules, default=(None, "block"))[-2:],
            )
        )
    classified_df = classify_urls(
        create_pages_df(spark, rows),
        create_df(spark, RULE_COLUMNS, rules),
        "block",
        prefix_digits,
    )
    assert_same_rows(classified_df, expected)


def test_empty_tables_and_incomplete_rules(spark):
    pages_df = create_pages_df(spark, [(1, "http://a.net/x")])
    assert (
        classify_urls(create_pages_df(spark, []), rule_table(spark, URL_RULES)).count()
        == 0
    )
    assert collect_tuples(classify_urls(pages_df, rule_table(spark, []))) == [
        (1, "a.net", "/x", None, "allow")
    ]
    rules_df = create_df(
        spark,
        RULE_COLUMNS,
        [("block", "net", None), (None, "a.net", "/"), ("allow", None, "/x")],
    )
    assert collect_tuples(classify_urls(pages_df, rules_df)) == [
        (1, "a.net", "/x", "net/", "block")
    ]
    with pytest.raises(Exception, match="not allow or block"):
        classify_urls(pages_df, rule_table(spark, [("deny", "net", "/")]))


def test_url_verdicts_matches_reference_sql(spark, sample_book):
    assert_matches_sql(url_verdicts(spark, sample_book), sample_book, "url_verdicts")
