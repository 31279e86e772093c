# These pages are synthetic, and some are intentionally malformed.
import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_blocks import extract_content_blocks
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.queries import page_texts
from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.support import collect_row_counts


def get_block_texts(page):
    return [text for text, _ in extract_content_blocks(page)[1]]


def run_extraction(spark, pages):
    rows = [(index, *page) for index, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    result_df = extract_main_text(with_conflicting_columns(pages_df))
    return [row.text for row in result_df.orderBy("page_id").collect()]


def make_unlabelled_page(body):
    return f"<div><div>Daily Ka</div><p>We use <i>crumbs</i>.</div><div>{body}</div><p>Imprint"


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = Counter()
    for page_id, url, page in read_rows(
        medium_dir, "pages", ("page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        parts = [
            re.sub("<[^>]*>", " ", part) for part in re.split("</?p>|</?h1>", article)
        ]
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page_id, url, text, len(text)] += 1
    assert (
        collect_row_counts(page_texts(spark, medium_dir).drop("n_template_blocks"))
        == expected
    )


@pytest.mark.parametrize("settings_name", [None, "as_if_huge"])
def test_detects_templates_per_host_without_semantic_markup(
    spark, request, settings_name
):
    if settings_name:
        request.getfixturevalue(settings_name)
    hosts = [
        "https://a.example/",
        "http://user@A.EXAMPLE:8080/x?y=",
        "//a.example#",
    ] * 10
    bodies = [
        f"<p>Story {i}</p>" + "<p>A common quote</p>" * (i < 10) for i in range(30)
    ]
    pages = [
        (f"{host}{i}", make_unlabelled_page(body))
        for i, (host, body) in enumerate(zip(hosts, bodies))
    ]
    pages += [("https://b.example/", make_unlabelled_page("Alone"))]
    assert run_extraction(spark, pages) == [
        *(f"Story {i}" + "\n\nA common quote" * (i < 10) for i in range(30)),
        "Daily Ka\n\nWe use crumbs.\n\nAlone\n\nImprint",
    ]


@pytest.mark.parametrize("settings_name", [None, "as_if_huge"])
def test_removes_section_specific_templates_on_large_hosts(
    spark, request, settings_name
):
    if settings_name:
        request.getfixturevalue(settings_name)
    sections = [
        ("a.example", "div", "Imprint", 150, False),
        ("a.example", "div", "Impressum", 100, False),
        ("a.example", "div", "A common quote", 99, True),
        ("a.example", "article", "A proverb", 150, True),
        ("a.example", "article", "Imprint", 1, True),
        ("b.example", "div", "Imprint", 2, True),
    ]
    pages, expected = [], []
    for host, tag, line, n_pages, is_retained in sections:
        for i in range(len(pages), len(pages) + n_pages):
            pages.append(
                (f"https://{host}/{i}", f"<{tag}><p>Story {i}<p>{line}</{tag}>")
            )
            expected.append(f"Story {i}" + f"\n\n{line}" * is_retained)
    assert run_extraction(spark, pages * 2) == expected * 2


def test_template_threshold_is_higher_inside_articles(spark):
    pages = [
        (f"https://{host}/{i}", f"<article><p>Story {i}<p>Tell a friend</article>")
        for host, n_pages in (("small.example", 4), ("large.example", 5))
        for i in range(n_pages)
    ]
    assert ["friend" in text for text in run_extraction(spark, pages)] == [True] * 4 + [
        False
    ] * 5


def test_edge_case_rows(spark):
    long_page = "".join(f"<p>line {i}" for i in range(30_000))
    rows = [(1, "https://a.example/", "<p>Copied</p>")] * 6 + [
        (None, "https://a.example/", None)
    ]
    rows += [(2, url, f"<p>{url}<p>Same") for url in (None, "", "no url", "/path")]
    rows += [(2, "https://a.example/", ""), (3, "https://b.example/", long_page)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = [(1, "Copied")] * 6 + [(None, ""), (2, "")]
    expected += [(2, f"{url}\n\nSame".strip()) for url in (None, "", "no url", "/path")]
    expected += [(3, "\n\n".join(f"line {i}" for i in range(30_000)))]
    assert collect_row_counts(
        extract_main_text(pages_df).select("page_id", "text")
    ) == Counter(expected)


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;\n c", ["a&b <p> é😀 c"]),
        ("<p>un<b>bro</b>ken<br>line<hr>next", ["unbroken line", "next"]),
        ("<div>one<p>two</p>three</div>", ["one", "two", "three"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e", list("abcde")),
        (
            '<title>t</title><script>x="</p><p>no"</script><STYLE>p{}</STYLE>yes',
            ["yes"],
        ),
        ('<!-- <p>no --><![if x]><?pi?><p title="a>b">1 < 2<p class="cut', ["1 < 2"]),
        (
            "<header>h</header><nav>n</nav><p>yes<aside>a</aside><form>f</form><footer>f",
            ["yes"],
        ),
        (
            '<p>yes <span class="ad-slot">no</span> too<div id=userComments><p>no',
            ["yes too"],
        ),
        (
            '<div class="has-sidebar shadow"><h2 id="related-work">yes</h2></div>',
            ["yes"],
        ),
        ('<p hidden>a<p style="display: none">b<p role="alert">c<p>yes', ["yes"]),
        (
            "<p>out<article><header><h1>a</h1></header>b<footer>c</footer></article>",
            ["a", "b"],
        ),
        ('<p>out<div class="sidebar-layout"><main>yes</main></div>', ["yes"]),
        (
            "<div><a>Home</a> | <a>Shop</a></div><p>Please see <a>this</a>.",
            ["Please see this."],
        ),
        ("<b><p>one</b> two</p></div></span>three", ["one two", "three"]),
    ],
)
def test_extracts_content_blocks(page, texts):
    assert get_block_texts(page) == texts


TAGS = "p div a b li td article main nav h1 script br span class=ad".split()
FUZZ_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    *"<>\"'=&x ",
    "<!--",
    "&#",
]


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_arbitrary_markup_yields_trimmed_blocks(page):
    assert all(
        text and text == " ".join(text.split()) for text in get_block_texts(page)
    )


def test_parses_pathological_markup_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<div>x",
        "<a ",
        "<!--",
        "</p>",
        '<a b="',
        "<",
        "<b><p>",
        "<li><ul>",
        "9",
    ):
        extract_content_blocks("&#" + fragment * 30_000)
    assert time.process_time() - start_time < 20


def test_empty_table(spark):
    assert run_extraction(spark, []) == []
