"""Tests for main text extraction. The HTML is synthetic, and some is deliberately malformed."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxonloom.llm.html_lines import longest_common_subsequence, page_lines
from taxonloom.llm.page_text import extract_main_text

LINES = st.lists(st.integers(0, 4), max_size=14)


@pytest.fixture
def texts_of(cluttered):
    def extract_texts(rows, **options):
        pages_df = cluttered("page_id long, url string, html string", rows)
        return [
            row.text
            for row in extract_main_text(pages_df, **options).sort("page_id").collect()
        ]

    return extract_texts


@settings(database=None, deadline=None, max_examples=400)
@given(LINES, LINES)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (a[i] == b[j]),
        )

    positions = longest_common_subsequence(a, b)
    remaining = iter(b)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(a[i] in remaining for i in positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<P> a \n\t b<B>c</B><br>d", ["a bc", "d"]),
        ("<p>&lt;b&gt; &amp;amp; &#x1F600;&nbsp;1 < 2", ["<b> &amp; 😀 1 < 2"]),
        (
            "<title>t</title><script>x = '</p>'</script><style>p {}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<a title='a > b' href=x>link</a><p class=it's>text</p><div",
            ["link", "text"],
        ),
        ("</div></p>a<!-- never closed", ["a"]),
        pytest.param(
            "&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"], id="huge reference"
        ),
        pytest.param(
            "<div>" * 50_000 + "x" + "</i>" * 50_000, ["x"], id="deep nesting"
        ),
        pytest.param("x" + "<a b=" * 100_000, ["x"], id="unclosed tags"),
    ],
)
def test_parses_html_into_lines(html, lines):
    assert [line.text for line in page_lines(html)] == lines


@pytest.mark.parametrize("block_pages", [3, 64])
def test_page_diff_alone_removes_section_templates(texts_of, prose, block_pages):
    articles = [[prose(4), prose(30)] for _ in range(40)]

    def make_page(i):
        host = f"host{i % 2}.example"
        section = f"part{i // 20}"
        lines = [
            f"Welcome to {host}",
            articles[i][0],
            "Read on",
            articles[i][1],
            f"In {section}",
        ]
        return (
            i,
            f"https://{host}/{section}/{i:02}",
            "".join(f"<div>{x}</div>" for x in lines),
        )

    expected = ["\n".join(article) for article in articles]
    # The first page of a section is paired with the last page of the previous section.
    expected[20:22] = [f"{text}\nIn part1" for text in expected[20:22]]
    assert (
        texts_of([make_page(i) for i in range(40)], block_pages=block_pages) == expected
    )


def test_removes_article_lines_only_if_shared_by_all_neighbors(texts_of, prose):
    articles = [[prose(30), *["A famous quote."] * (i < 6)] for i in range(10)]
    rows = [
        (
            i,
            f"http://a.example/{i}",
            f"<article><p>{'<p>'.join(lines)}<p>Tell a friend</article>",
        )
        for i, lines in enumerate(articles)
    ]
    assert texts_of(rows) == ["\n".join(lines) for lines in articles]


def test_removes_boilerplate_elements_without_neighbor_page(texts_of):
    html = """<div class="has-sidebar"><header>Site</header><nav>Menu</nav><p>Stray</p>
        <article><header><h1>Title</h1></header><div class="ad-slot"><p>Buy</div><p><b>Body
        <form>Sign up</form><p>More</p><div id="comments"><article>First!</article></div>
        </article><aside>Also</aside><footer>End"""
    assert texts_of([(1, "http://a.example/", html)]) == ["Title\nBody\nMore"]


def test_main_content_and_its_ancestors_are_not_boilerplate(texts_of):
    htmls = [
        "<form id=page><nav>Menu</nav><article><h2>Title</h2><p>Body</article><p>Search</form>",
        '<div class="content-sidebar-wrap"><article>Title<p>Body</article><aside>Also</aside>',
        '<main><article class="post comments-enabled">Title<p>Body<div class=share-box>Share',
        '<article class="sponsored"><h1>Title</h1>Body</article><aside><article>A long teaser',
        "<form><nav>Menu</nav><h1>Title</h1><p>Body<button>Send</button></form>",
        "<article>Title<p>Body</article><div class=comment-list><article>A far longer comment",
        "<p>Title<p>Body</p><div id=comments><article>A far longer comment</div><form>Sign up",
    ]
    assert (
        texts_of([(i, None, html) for i, html in enumerate(htmls)])
        == ["Title\nBody"] * 7
    )


def test_keeps_headings_shared_by_all_articles(texts_of, prose):
    recipes = [prose(9) for _ in range(10)]
    htmls = [f"<article><h2>Ingredients</h2><p>{text}</article>" for text in recipes]
    texts = texts_of(
        [(i, f"http://a.example/{i}", html) for i, html in enumerate(htmls)]
    )
    assert texts == [f"Ingredients\n{text}" for text in recipes]


def test_removes_long_menu_from_short_article_with_near_duplicates(texts_of, prose):
    menu = "<li>".join(prose(4) for _ in range(30))
    articles = [prose(3) for _ in range(10)]
    articles[3:6] = [articles[3]] * 3
    rows = [
        (i, f"//a.example/{i}", f"{menu}<p>{articles[i]}<p>{i} views")
        for i in range(10)
    ]
    assert texts_of(rows) == [
        f"{article}\n{i} views" for i, article in enumerate(articles)
    ]


def test_page_diff_matches_brute_force_without_semantic_markup(cluttered, prose):
    rng = random.Random(6)
    template = [prose(2) for _ in range(12)]
    urls = [
        f"http://h{rng.randrange(3)}.example/{path}"
        for path in rng.sample(range(999), 60)
    ]
    pages = {url: [line for line in template if rng.random() < 0.6] for url in urls}
    for lines in pages.values():
        lines.insert(rng.randrange(len(lines) + 1), prose(20))

    expected = []
    for page_id, url in enumerate(urls):
        host_urls = sorted(other for other in urls if other[:9] == url[:9])
        neighbor_url = host_urls[abs(host_urls.index(url) - 1)]
        content_lines = [line for line in pages[url] if line not in pages[neighbor_url]]
        expected.append(
            (
                page_id,
                url,
                "\n".join(content_lines),
                len(pages[url]) - len(content_lines),
            )
        )
    rows = [
        (page_id, url, "<div>".join(pages[url])) for page_id, url in enumerate(urls)
    ]
    pages_df = cluttered("page_id long, url string, html string", rows)
    assert sorted(extract_main_text(pages_df, block_pages=5).collect()) == expected


def test_handles_edge_case_pages(texts_of, prose):
    long_article = [prose(5) for _ in range(30_000)]
    rows = [
        (None, None, "<p>no address"),
        (1, "http://a.example/1", None),
        (2, "::", ""),
    ]
    rows += [(3, "http://b.example/x", "<p>twin")] * 2 + [
        (4, "http://b.example/x?a=1", "<p>twin")
    ]
    rows += [
        (5, "http://a.example/2", "<p>".join([*long_article, "end"])),
        (6, "//A.example/3", "b<p>end"),
    ]
    assert texts_of(rows) == [
        "no address",
        "",
        "",
        "twin",
        "twin",
        "twin",
        "\n".join(long_article),
        "b",
    ]
    assert texts_of([]) == []
