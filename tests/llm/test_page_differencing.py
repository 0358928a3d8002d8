import html
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskloom.llm.jobs import html_extraction
from riskloom.llm.kernels.alignment import longest_common_subsequence
from riskloom.llm.kernels.html_lines import text_lines
from riskloom.llm.page_differencing import extract_main_text
from tests.llm.corpora import collect_multiset, generate_text
from tests.tables import read_table_rows

MARKUP_CASES = [
    (
        "<p>a &amp;amp; <b>b</b>c\n\t d&#33;<p>e<br>f &lt;p&gt; 1 < 2",
        ["a &amp; bc d!", "e", "f <p> 1 < 2"],
    ),
    (
        '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
        ["kept"],
    ),
    (
        "<header>site</header><nav>menu</nav><p>kept</p><aside>side</aside><form>find</form><footer>c",
        ["kept"],
    ),
    (
        '<div id="cookieNotice">n</div><div class="x ad-slot">a</div><p class="read">kept<p hidden>h',
        ["kept"],
    ),
    (
        "<p>teaser<article><header><h1>Title</h1>by me</header><p>kept</article>after",
        ["Title", "kept"],
    ),
    (
        '<article><p>kept<section class="comments"><article><p>first!</article></section></article>',
        ["kept"],
    ),
    (
        '<div class="has-sidebar"><form><main><p>kept</main></form><div class="sidebar">s</div></div>',
        ["kept"],
    ),
    (
        '<ul><li class="promo">p<li>kept<ul><li>inner</ul><li><a href="/x">link</a></ul>',
        ["kept", "inner"],
    ),
    (
        '<article><p>see <span class="ad">buy</span><a href="/x">the whole story</a>',
        ["see the whole story"],
    ),
    (
        '<form><div class="sidebar-wrap"><h1>Title</h1><p>kept</p><div class="ad">buy</div>',
        ["Title", "kept"],
    ),
    (
        "<p>buy<div><div><h1>Title</h1>me</div><p>a rather long story</div><p>no",
        ["Title", "me", "a rather long story"],
    ),
    (
        "<h1>Title</h1><p>a rather long story</p><article>first!</article>",
        ["Title", "a rather long story"],
    ),
    ('<div class="ad">buy</div><article><h1></h1></article>', []),
    (
        '<div class="banner"><h1>Site</h1></div><p>a rather long story<div class="ad">buy',
        ["a rather long story"],
    ),
    ('<svg/><p>kept <a href="cut', ["kept"]),
    ("<div>" * 50_000 + "deep &#" + "9" * 5_000 + ";" + "</i>" * 50_000, ["deep �"]),
]


def pages(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(["text", "host", "page", "lines"], lit("extra"))
    )


def page(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize("case", range(len(MARKUP_CASES)))
def test_extracts_content_lines_from_markup(case):
    markup, expected = MARKUP_CASES[case]
    assert [line.text for line in text_lines(markup)] == expected


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if not i or not j:
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1]),
        )

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
    assert len(positions) == lcs_length(len(left), len(right))


def test_removes_per_section_boilerplate_on_large_host(spark, small_tasks):
    articles = {
        i: [generate_text(12, seed=i), generate_text(9, seed=1000 + i)]
        for i in range(150)
    }
    rows = [
        (
            i,
            f"https://{'WWW.' * (i % 2)}a.example/{i % 3}/{i}",
            page(f"Welcome to {i % 3}", *lines, "Call us"),
        )
        for i, lines in articles.items()
    ]
    expected = Counter((i, "\n".join(lines)) for i, lines in articles.items())
    assert (
        collect_multiset(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_handles_duplicates_single_page_hosts_semantic_markup_and_edge_cases(spark):
    text_a = generate_text(12, 1)
    text_b = generate_text(12, 2)
    long_page_lines = [generate_text(5, i) for i in range(10, 20_000)]
    article_template = (
        "<article><p>A shared saying</p><div>Like us</div><p>{}</article>"
    )
    cases = [
        (1, "http://a.example/1", page("Menu", text_a), text_a),
        (1, "http://a.example/1", page("Menu", text_a), text_a),
        (2, "http://a.example/1?print", page("Menu", text_a), text_a),
        (
            None,
            "http://a.example:80/2#top",
            page("Menu", *long_page_lines),
            "\n".join(long_page_lines),
        ),
        (4, "http://alone.example/1", page("Menu", text_b), f"Menu\n{text_b}"),
        (
            5,
            "http://c.example/1",
            article_template.format(text_a),
            f"A shared saying\n{text_a}",
        ),
        (
            6,
            "http://c.example/2",
            article_template.format(text_b),
            f"A shared saying\n{text_b}",
        ),
        (7, None, page("Menu", text_a), f"Menu\n{text_a}"),
        (8, None, page("Menu", text_b), f"Menu\n{text_b}"),
        (9, "http://a.example/3", None, ""),
        (10, "not an address", "", ""),
    ]
    actual = collect_multiset(
        extract_main_text(pages(spark, [case[:3] for case in cases])), "*"
    )
    assert actual == Counter((page_id, url, text) for page_id, url, _, text in cases)


def test_removes_boilerplate_from_long_runs_of_exact_and_near_duplicates(
    spark, small_tasks
):
    article = generate_text(80, 1)
    lines_by_url = {f"http://a.example/a?sid={i}": [article] for i in range(100)}
    lines_by_url |= {
        f"http://b.example/a?sid={i}": [article, f"Visit {i}"] for i in range(300)
    }
    lines_by_url |= {
        f"http://{host}.example/{path}": [generate_text(30, ord(path))]
        for host in "ab"
        for path in "0z"
    }
    rows = [
        (i, url, page("Menu", *lines, "Call us"))
        for i, (url, lines) in enumerate(lines_by_url.items())
    ]
    expected = Counter((url, "\n".join(lines)) for url, lines in lines_by_url.items())
    assert (
        collect_multiset(extract_main_text(pages(spark, rows)), "url", "text")
        == expected
    )


def test_skips_all_superset_pages_when_selecting_reference_page(spark):
    article = generate_text(30, 1)
    superset_pages = {
        f"a/{i}": page("Menu", article, generate_text(30, 10 + i)) for i in range(100)
    }
    site_pages = {"a": page("Menu", article), **superset_pages}
    rows = [
        (None, f"http://{host}.example/{path}", markup)
        for host in "ab"
        for path, markup in site_pages.items()
    ]
    rows.append((None, "http://a.example/z", page("Menu", generate_text(30, 2))))
    text_by_url = dict(
        extract_main_text(pages(spark, rows)).select("url", "text").collect()
    )
    assert (text_by_url["http://a.example/a"], text_by_url["http://b.example/a"]) == (
        article,
        f"Menu\n{article}",
    )


def test_non_adjacent_duplicate_pages_on_host_yield_same_text(spark):
    rows = [
        (
            i,
            f"http://a.example/{i // 4}/{i}",
            page(f"Menu {i // 4}", generate_text(12, i)),
        )
        for i in range(8)
    ]
    rows.append((0, "http://a.example/short-link", rows[0][2]))
    expected = Counter((page_id, generate_text(12, page_id)) for page_id, _, _ in rows)
    assert (
        collect_multiset(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_handles_empty_table(spark):
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracts_article_text_from_sample_pages(spark, tiny_dir):
    def extract_article(markup: str) -> str:
        inner_html = markup.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(tiny_dir, "pages")
    ]
    assert collect_multiset(html_extraction(spark, tiny_dir), "*") == Counter(
        (*row, len(row[2])) for row in expected
    )
