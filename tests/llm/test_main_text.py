"""Tests for main text extraction. All pages, hosts and page comments are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import LONG_TEXT, prose
from tests.support import (
    assert_same_rows,
    configured,
    most_rows_of_any_step,
    get_physical_plan,
    create_df,
)
from voltrail.llm.html_blocks import parse_page
from voltrail.llm.main_text import extract_main_text
from voltrail.llm.suffix_arrays import TokenStream

PAGES_SCHEMA = "page_id bigint, url string, html string"

MARKUP_CASES = {
    "references and white space": (
        "<p> a &amp;amp;\n b&nbsp;&#233;&#x1F600; &lt;p&gt;</p>",
        ["a &amp; b é😀 <p>"],
    ),
    "inline and block tags": (
        "<P>un<b>bro</b>ken<br>a<p>open <i>ends<div>b",
        ["unbroken", "a", "open ends", "b"],
    ),
    "scripts and comments": (
        '<title>t</title><script>a="</p><p>x"</script><!-- <p>y --><style>p{}</style>z',
        ["z"],
    ),
    "signs that are no markup": (
        '1 < 2 > 0 <a title="a > b">and</a> <3 more words',
        ["1 < 2 > 0 and <3 more words"],
    ),
    "cut off in a tag": ('<p>text</p><div class="unfinis', ["text"]),
    "cut off in a script": ("<p>text</p><script>var x", ["text"]),
    "a huge reference": (f"a&#{'9' * 5_000};b", ["a\N{REPLACEMENT CHARACTER}b"]),
    "furniture by tag": (
        "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f</footer>",
        ["a"],
    ),
    "furniture by name": (
        '<div id=cookieBar><div>x</div>y</div><p class="ad-slot">x<p class="loaded">a',
        ["a"],
    ),
    "hidden things": (
        '<p hidden>x</p><p style="display: none">x</p><div role="navigation">x</div>a',
        ["a"],
    ),
    "an article's own header": (
        "x<article><header><h1>T</h1></header>a<footer>x</footer></article>",
        ["T", "a"],
    ),
    "comments and teasers": (
        '<article><h1>T</h1>a<div class="comments"><article>x</article></div></article><article>teaser</article>',
        ["T", "a"],
    ),
    "a page inside a form": (
        '<form><div class="sidebar-left"><main>a<nav>x</nav></main>x</div></form>',
        ["a"],
    ),
    "around the headline": (
        "<div>x</div><div><h1>T</h1><p>some words</p></div><div>y</div>",
        ["T", "some words"],
    ),
    "a list of links": (
        '<li><a href="/">Home</a><li><a>Shop</a></li><p>See <a>this</a> page.',
        ["See this page."],
    ),
    "deep nesting": ("<div><b>" * 20_000 + "a" + "</i>" * 20_000, ["a"]),
}


@pytest.mark.parametrize("case", MARKUP_CASES)
def test_parses_html_into_text_blocks(case):
    html, expected_blocks = MARKUP_CASES[case]
    assert parse_page(html).blocks == expected_blocks


def test_suffix_array_counts_distinct_pages_per_phrase():
    rng = Random(0)
    pages = [
        b" ".join(rng.choices([b"a", b"b", b"a\nb"], k=rng.randrange(30)))
        for _ in range(40)
    ]
    tokenized_pages = [
        (b"\n%b\n" % page).replace(b"\n", b" | ").split() for page in pages
    ]
    expected = Counter(
        phrase
        for tokens in tokenized_pages
        for phrase in set(zip(*(tokens[n:] for n in range(5))))
    )
    stream = TokenStream(pages, 5)
    phrases, n_pages = stream.repeats(3)
    assert sorted(n_pages) == sorted(n for n in expected.values() if n >= 3)
    assert stream.count_pages(phrases).tolist() == n_pages.tolist()


def make_site_pages():
    """Yield (page_id, url, html, expected_text) rows."""
    header = "Welcome to our fine site"
    footer = "Printed with care since 1999 by hand"
    quote = prose(12, "quote")
    for n in range(60):
        content = [prose(20, n), *[quote] * (n % 5 == 0), prose(9, -n - 1)]
        offer = ["Try our new weekly offer today"] * (n < 18)
        blocks = [header, "Index", *content, *offer, f"{footer} no.{n}"]
        yield n, f"https://Plain.example/{n}", "".join(
            f"<div>{block}</div>" for block in blocks
        ), " ".join(content)
    for n in range(100, 120):
        content = [prose(30, n), *[quote] * (n % 2)]
        html = f"<article>{''.join(f'<p>{block}' for block in content)}<p>Tell your friends about us</article>"
        yield n, f"http://news.example/{n}?x=1", html, " ".join(content)
    for n in range(200, 206):
        yield n, f"http://copies.example/{n}", f"<article><h1>No. {n}</h1>{quote}</article>", f"No. {n} {quote}"
        yield n + 10, f"http://bare-copies.example/{n}", f"<p>{quote}", quote
    yield from [
        (300, "http://alone.example/", f"<p>{header}<p>{quote}", f"{header} {quote}")
    ] * 3
    yield 301, "http://long.example/", f"<nav>x</nav><p>{LONG_TEXT}", LONG_TEXT
    yield 302, None, "<p>no address", "no address"
    yield 303, "http://empty.example", None, ""
    yield None, "not an address", "", ""


@pytest.mark.parametrize(
    ("n_partitions", "shard_bytes"),
    [(1, 2**22), (8, 6_000)],
    ids=["whole hosts", "shards"],
)
def test_removes_per_host_boilerplate_and_keeps_unique_text(
    spark, n_partitions, shard_bytes
):
    pages = create_df(spark, PAGES_SCHEMA, (row[:3] for row in make_site_pages()))
    pages = pages.withColumns(
        dict.fromkeys(["host", "page", "shard", "text", "blocks", "n_shards"], F.lit(1))
    )
    with configured(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        texts = extract_main_text(pages, shard_bytes=shard_bytes).select(
            "page_id", "url", "text"
        )
        assert_same_rows(
            texts, ((page_id, url, text) for page_id, url, _, text in make_site_pages())
        )


def test_passes_over_large_host_reuse_one_shuffle(spark, data_root):
    texts = extract_main_text(
        spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet")),
        shard_bytes=20_000,
    )
    texts.collect()
    assert get_physical_plan(texts).count("ReusedExchange [page_id") == 2


def test_small_shards_do_not_exchange_unique_phrases(spark):
    n_pages, n_words = 100, 200
    rows = [
        (
            n,
            "http://long.example/",
            f"<p>Welcome to our fine site<p>{prose(n_words, n)}",
        )
        for n in range(n_pages)
    ]
    texts = extract_main_text(create_df(spark, PAGES_SCHEMA, rows), shard_bytes=2_000)
    assert most_rows_of_any_step(texts) < 2 * n_pages * n_words
    assert_same_rows(
        texts.select("page_id", "text"),
        ((n, prose(n_words, n)) for n in range(n_pages)),
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []
