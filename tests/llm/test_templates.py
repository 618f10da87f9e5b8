"""Tests for HTML template removal. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re

import pyarrow.parquet as pq

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tradeloom.llm.queries import main_texts
from tradeloom.llm.templates import TemplateRemover

MARKUP_CASES = {
    None: "",
    "": "",
    "plain &lt;text&gt; &amp;amp; a < b &#x1F600;": "plain <text> &amp; a < b 😀",
    "<P>one\n\t<B>two<br>three<p>fo</b>ur</P>five<hr>six": "one two three\nfour\nfive\nsix",
    '<title>T</title><script>x="</p>"</SCRIPT ><!-- <p>no --><p title="a>b">yes<style>p{}</style>!<!-- open': "yes!",
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td class=ad>no<tr><td>e</table>": "a\nb\nc\nd\ne",
    "<header>no</header><p>no<article><header><h1>Title</h1>by me</header><p>Text <a href=x>link</a>"
    "<button>no</button><aside>no</aside><div id='user-comments'><article>no</article></div><form>no</form>"
    "<p hidden>no<p class='lead shadow'>End</article><footer>no": "Title\nText link\nEnd",
    "<body class=sidebar><form><div class='has-sidebar'><main><p>kept</main><p>no</div></form>": "kept",
    "<div><a href=/>Home</a> | <a href=/x>More</a></div><div>See <a href=/>this</a></div>": "See this",
    "<nav>nothing but a menu</nav>": "",
    "<div>" * 20_000 + "deep" + "</span></i>" * 20_000: "deep",
    "<p>long" * 50_000: "\n".join(["long"] * 50_000),
    "start" + "<a b='" * 50_000: "start",
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows).repartition(3)
    )


def test_pages_without_host_use_only_markup_heuristics(spark):
    keys = [(1, None), (1, None), (None, "no host")]
    extracted_df = TemplateRemover().extract(
        create_pages_df(
            spark, [(*key, markup) for markup in MARKUP_CASES for key in keys]
        )
    )
    assert_same_rows(
        extracted_df,
        [(*key, text, 0) for text in MARKUP_CASES.values() for key in keys],
    )


def test_detects_template_by_per_host_frequency_without_semantic_markup(
    spark, like_a_cluster
):
    rng, rows, expected = random.Random(0), [], []
    for page_id in range(30):
        text = random_text(rng, 20)
        advice = "Wear a hat." if page_id < 9 else random_text(rng, 3)
        markup = (
            f"<div class='c{page_id}'><p>Welcome to us</p><p>Open <b>daily</b></p></div>"
            f"<div><p>{text}</p><div>Tell a friend</div><p>{advice}</p></div><div>All rights reserved</div>"
        )
        rows.append(
            (
                page_id,
                f"https://{'BIG' if page_id % 2 else 'big'}.example/{page_id}",
                markup,
            )
        )
        expected.append((page_id, f"{text}\n{advice}", 4))
    rows += [rows[0]] * 100 + [
        (99, "https://other.example/", "<div>All rights reserved</div>")
    ]
    expected += [expected[0]] * 100 + [(99, "All rights reserved", 0)]
    assert_same_rows(
        TemplateRemover().extract(create_pages_df(spark, rows)).drop("url"), expected
    )


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    def article_blocks(page_id):
        return [f"Story {page_id}", *["A favourite saying"] * (page_id % 2)]

    rows = [
        (
            n,
            "http://a.example/",
            f"<article><p>{'<p>'.join(article_blocks(n))}<p>Tell a friend",
        )
        for n in range(20)
    ]
    extracted_df = (
        TemplateRemover()
        .extract(create_pages_df(spark, rows))
        .select("page_id", "text")
    )
    assert_same_rows(
        extracted_df, [(n, "\n".join(article_blocks(n))) for n in range(20)]
    )


def test_empty_input_returns_no_rows(spark):
    assert TemplateRemover().extract(create_pages_df(spark, [])).collect() == []


def test_main_texts_returns_article_text_for_each_page(spark, sample_book):
    expected = []
    for page in pq.read_table(f"{sample_book}/pages.parquet").to_pylist():
        article = re.sub(
            "</?b>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(main_texts(spark, sample_book).drop("template_blocks"), expected)
