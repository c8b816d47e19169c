"""All pages in these tests are synthetic."""

import html
import re

import pytest

from footfall.llm.main_text import extract_article, extract_main_text, top_paths_by_host
from footfall.llm.queries import page_articles, read_table
from tests.llm.corpus import collect_sorted_by_id, generate_text, with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = generate_text(1, 60)
BOILERPLATE_HTML = f"""<!DOCTYPE html><html><head><title>A <b> title</title><style>p {{}}</style></head><body>
<header><h1>The site</h1></header><div id="cookie-notice"><p>{generate_text(2, 80)}</p></div>
<div><ul><li><a href="/a>b">One</a><li><a href=/b>Two</a><li><a>Three</a></ul></div>
<div class="page has-sidebar">%s<aside><p>{generate_text(3, 90)}</p></aside></div>
<section class="comments"><article><div class="content"><p>{generate_text(4, 200)}</p></div></article></section>
<footer>&copy; nobody</footer><script>document.write("<p>no</p>")</script>"""


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        (
            f"<article><header><h1>Title</h1></header><div><div><p>{ARTICLE_TEXT}</div></div></article>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<div class='x'><p>{ARTICLE_TEXT}<div class='adSlot'>Buy</div><form>Join</form><p>End</div>",
            f"{ARTICLE_TEXT} End",
        ),
        (
            f"<main><p>{ARTICLE_TEXT}<p hidden>no<p>o<b>n</b>e<br>two<ul><li>a<li>b</ul></main>",
            f"{ARTICLE_TEXT} one two a b",
        ),
        (
            f"<main>{ARTICLE_TEXT} <!-- <p>no --> &lt;p&gt;&amp;amp;\n\t&#233;&nbsp;1 < 2</main>",
            f"{ARTICLE_TEXT} <p>&amp; é 1 < 2",
        ),
        (
            f"<article><p>{ARTICLE_TEXT} <a href=x>link</a>.<table><tr><td>1<td>2</table></article>",
            f"{ARTICLE_TEXT} link. 1 2",
        ),
    ],
    ids=["wrapped", "interrupted", "unclosed", "references", "links and tables"],
)
def test_extracts_full_article_without_boilerplate(inner, expected):
    assert extract_article(BOILERPLATE_HTML % inner, []) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain  text", "plain text"),
        ("<nav><a>Home</a></nav><div class='ad'>Buy</div><footer>Bye</footer>", ""),
        ("<form><div id='content'>Inside a form</div></form>", "Inside a form"),
        (
            "<article class='post comments-open'>Still the story</article>",
            "Still the story",
        ),
        ("<div class=a>one</div><aside></aside></div></p><script>never closed", "one"),
        ("<p>cut off<a href='", "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<a " * 50_000, ""),
    ],
    ids=[
        "no markup",
        "no article",
        "form",
        "odd class",
        "stray tags",
        "cut",
        "deep",
        "huge reference",
        "endless tag",
    ],
)
def test_handles_malformed_pages(page, expected):
    assert extract_article(page, []) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<div class=txt>Short.</div><div class=comments><article>{ARTICLE_TEXT}</article></div>",
            "Short.",
        ),
        (f"<div class=comment-content>{ARTICLE_TEXT}</div>", ""),
        (
            f"<aside><div class=content>{ARTICLE_TEXT}</div></aside><article hidden>{ARTICLE_TEXT}</article>",
            "",
        ),
        (
            f"<div class=sidebar><div class=widget-content>{ARTICLE_TEXT}</div></div><form><div>{ARTICLE_TEXT}</div></form>",
            "",
        ),
        (
            f"<main><article>{ARTICLE_TEXT}</article><article><a href=x>Read this next</a></article></main>",
            ARTICLE_TEXT,
        ),
        (
            f"<div>Our site</div><div><p>{ARTICLE_TEXT}</div><div>All rights reserved</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<article>{ARTICLE_TEXT}<div role=dialog>Accept</div><p role=search>Find<p aria-hidden=true>x</article>",
            ARTICLE_TEXT,
        ),
    ],
    ids=[
        "long comments",
        "comments only",
        "aside",
        "sidebar and form",
        "teaser",
        "nameless neighbours",
        "roles",
    ],
)
def test_boilerplate_is_not_extracted_as_article(page, expected):
    assert extract_article(page, []) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<main><h1>Title</h1><div class=content>{ARTICLE_TEXT}</div></main>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<h1>Site</h1><main><header><h1>Title</h1></header><div class=entry>{ARTICLE_TEXT}</div></main>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<div class='layout sidebar-left'><div class=txt>{ARTICLE_TEXT}</div><div class=sidebar>More</div></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<form><nav>Home</nav><div class=txt>{ARTICLE_TEXT}</div><button>Send</button></form>",
            ARTICLE_TEXT,
        ),
        (
            f"<article>{ARTICLE_TEXT}<pre>x = 1 <span class=comment># one</span></pre></article>",
            f"{ARTICLE_TEXT} x = 1 # one",
        ),
        (
            f"<article>{ARTICLE_TEXT}<h2 id=related-work>Related work</h2></article>",
            f"{ARTICLE_TEXT} Related work",
        ),
        (
            f"<div class=txt>{ARTICLE_TEXT}</div><div class=ad>Buy</div><div class=txt>End.</div>",
            f"{ARTICLE_TEXT} End.",
        ),
        (
            f"<div class='menu-closed sticky-footer'><article>{ARTICLE_TEXT}</article></div>",
            ARTICLE_TEXT,
        ),
    ],
    ids=[
        "title",
        "title in a header",
        "layout",
        "page in a form",
        "code",
        "heading anchor",
        "two parts",
        "page state",
    ],
)
def test_article_content_is_not_removed_as_boilerplate(page, expected):
    assert extract_article(page, []) == expected


def test_host_paths_distinguish_classes_differing_only_in_digits(spark):
    def make_page(article: str, comments: str) -> str:
        return f"<div class=c1>Our site</div><div class=c2><p>{article}</div><div class=c3><p>{comments}</div>"

    html_pages = [
        *[make_page(ARTICLE_TEXT, "Nice.")] * 3,
        make_page("Short news.", generate_text(5, 300)),
        "<div class=c2>Alone.</div>",
    ]
    pages = spark.createDataFrame(
        [
            (page_id, "https://a.example/", page)
            for page_id, page in enumerate(html_pages)
        ],
        PAGES_SCHEMA,
    )
    assert [
        row.text for row in collect_sorted_by_id(extract_main_text(pages), "page_id")
    ] == [*[ARTICLE_TEXT] * 3, "Short news.", "Alone."]


def test_host_path_takes_precedence_when_comments_are_longer_than_article(spark):
    def make_page(class_suffix: int, article: str, comments: str) -> str:
        return f"<div class='box-{class_suffix} wide'><p>{article}</p></div><div class='below'><p>{comments}</p></div>"

    comment_heavy_page = make_page(9, "Short news.", generate_text(5, 300))
    rows = [
        (
            page_id,
            f"https://News.example/{page_id}",
            make_page(page_id, ARTICLE_TEXT, "Nice."),
        )
        for page_id in range(4)
    ]
    rows += [
        (4, "http://me@news.example:80?x", comment_heavy_page),
        (5, "https://other.example/", comment_heavy_page),
    ]
    rows += [(6, "https://news.example/new", "<article>Another template</article>")]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert top_paths_by_host(pages).collect() == [
        ("news.example", ["body>div.box.wide"])
    ]
    texts = [
        row.text for row in collect_sorted_by_id(extract_main_text(pages), "page_id")
    ]
    assert texts == [
        *[ARTICLE_TEXT] * 4,
        "Short news.",
        generate_text(5, 300),
        "Another template",
    ]


@pytest.mark.parametrize(
    "filling",
    [
        "",
        " &nbsp;\n",
        "<div class=ad>Buy</div>",
        "<a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a>",
    ],
    ids=["nothing", "white space", "boilerplate", "menu"],
)
def test_host_path_without_text_falls_back_to_next_path_or_page_level_extraction(
    filling,
):
    page = f"<main><h1>Title</h1><div class=a>{filling}</div><div class=b>Short.</div><article>{ARTICLE_TEXT}</article></main>"
    assert (
        extract_article(page, ["body>main>div.a", "body>main>div.b"]) == "Title Short."
    )
    assert extract_article(page, ["body>main>div.a"]) == f"Title {ARTICLE_TEXT}"


def test_handles_edge_case_rows_and_tied_path_counts(spark):
    long_text = generate_text(6, 100_000)
    url = "https://a.example/"
    rows = [(0, None, None), (1, "no url", ""), (2, None, "<p>x</p>"), (3, url, None)]
    rows += [(4, url, f"<section>{long_text}</section>")] * 2 + [
        (None, url, "<main>y</main>")
    ] * 2
    pages = with_extra_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "text", "host", "_host", "paths"
    )
    extracted_rows = collect_sorted_by_id(extract_main_text(pages), "page_id")
    assert [row.text for row in extracted_rows] == [
        "",
        "",
        "x",
        "",
        long_text,
        long_text,
        "y",
        "y",
    ]
    assert {(row.host, row["_host"], row.paths) for row in extracted_rows} == {
        ("extra",) * 3
    }
    assert top_paths_by_host(pages).first().paths == ["body>main", "body>section"]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, shop):
    for row in (
        read_table(spark, shop, "pages")
        .join(page_articles(spark, shop), "page_id", "left")
        .collect()
    ):
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        assert row.n_chars == len(row.text)
