"""Tests that HTML extraction returns the full article without boilerplate across page layouts."""

import html
import random

import pyarrow as pa
import pytest

from tests.llm.support import to_multiset, random_text, table
from textkin.llm.html_text import extract_main_text, main_text

LINKS = "<ul>" + '<li><a href="/x">Somewhere else</a>' * 8 + "</ul>"
BOILERPLATE = "<p>" + "Words that are no part of the article. " * 30 + "</p>"

LAYOUTS = {
    "semantic": f"""<title>Site</title><style>p{{}}</style><script>x = "</p><p>no";</script>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><div>A loose line</div>
        <article>@</article><aside>{BOILERPLATE}</aside><footer>{BOILERPLATE}""",
    "classes": f"""<body class="has-sidebar"><div id="cookieNotice">{BOILERPLATE}</div>
        <div class="post tag-social">@<div class="ad-slot">Buy</div><form>{BOILERPLATE}</form></div>
        <section id="comments"><article>{BOILERPLATE}</article></section></body>""",
    "unmarked": f"""<div>{LINKS}</div><div>Sale now on</div><div>@</div>
        <div>{LINKS}</div><div>Small print</div>""",
    "table": f"<table><tr><td>{LINKS}<td>@<td>{LINKS}<tr><td>Small print</table>",
    "wrapped": f'<div class="sidebar-left"><article>@</article><div id="sidebar">{BOILERPLATE}',
    "two_columns": f"<main><div>@</div><div>{LINKS}</div></main><div>{BOILERPLATE[:200]}</div>",
    "one_form": f"<form><nav>{LINKS}</nav><div>@</div><p hidden>{'Unseen ' * 99}</form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    rng = random.Random(layout)
    for _ in range(30):
        sizes = [3, *rng.sample([1, 1, 2, 2, 9, 40, 300], rng.randrange(7)), 60, 1]
        title, *blocks = (
            random_text(rng, size) + rng.choice(["", " <&>", " é"]) for size in sizes
        )
        article = f"<h1>{html.escape(title)}</h1>" + "".join(
            f"<p>\n {html.escape(block)}{rng.choice(['</p>', '', '<b><br>'])}"
            for block in blocks
        )
        assert main_text(LAYOUTS[layout].replace("@", article)) == "\n".join(
            [title, *blocks]
        )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>un<b>broken</b> &#233;&#x41;&copy; &amp;lt; a\n\t b",
            "unbroken éA© &lt; a b",
        ),
        (
            "<article><header><h1>Title</h1>Byline</header>A<p><a>link</a>",
            "Title\nA\nlink",
        ),
        ("<div>A notice that is longer than it</div><article>Tiny</article>", "Tiny"),
        (
            "<div id=header><h1>Site</div><div class=post-header><h1>Title</h1>Byline",
            "Title",
        ),
        ("<article><p>One</article><div>A loose line</div><article><p>Two", "One\nTwo"),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<p title='a>b'>x<!-- <p>y --><![odd]></i></div>", "x"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"{LINKS}<script>never closed", ""),
    ],
    ids=range(10),
)
def test_handles_edge_case_markup(page, text):
    assert main_text(page) == text


def test_handles_edge_case_rows_and_empty_input(spark):
    def run_extraction(rows):
        pages_df = table(
            spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
        )
        return to_multiset(extract_main_text(pages_df).collect())

    block = "many words " * 10 + "end"
    rows = [(1, None, None), (None, "u", ""), (2, "u", "<p>x"), (2, "u", "<p>x")]
    expected = [(1, None, ""), (None, "u", ""), (2, "u", "x"), (2, "u", "x")]
    assert run_extraction([*rows, (3, "u", f"<p>{block}" * 10_000)]) == to_multiset(
        [*expected, (3, "u", "\n".join([block] * 10_000))]
    )
    assert not run_extraction([])
