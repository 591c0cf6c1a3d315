import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientela.llm import queries
from clientela.llm.main_text import extract_main_text, main_text
from clientela.sources.tables import read_table
from tests.comparison import get_executed_plan
from tests.llm.corpora import with_conflicting_columns

# All pages in this module are synthetic.
FIRST_PARAGRAPH = "The river rose overnight, covering the lower meadows, and by morning the ferry, a flat wooden boat, had gone."
SECOND_PARAGRAPH = "Nobody in the village, not even the miller, could remember water so high, so brown, or so fast as this."
COMMENT_TEXT = (
    "Great read, thanks, really, I loved it, and so did my aunt, my uncle, and their dog, who barked. "
    * 9
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
)
EXPECTED = f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End."
LINKS = (
    "<ul>"
    + '<li><a href="/x">Another story, with commas, that you may like</a>' * 9
    + "</ul>"
)
FRAGMENTS = "< > </ <p> </p> <li> <td> <tr> <a </a> <b> <div> </div> <!-- <![ = ' &# x , <br>".split()


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><p>All rights reserved</p></div>",
        f"<div class=post>{ARTICLE_HTML}</div><div id=readerComments><article><p>{COMMENT_TEXT}</p></article></div>",
        f"<div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar><p>{COMMENT_TEXT}</p></div></div>",
        f"<div class=sidebar-layout><main>{ARTICLE_HTML}</main><aside>Weather</aside></div>",
        f"<div class='fixed-header comments-open'><div>{ARTICLE_HTML}</div></div><div class=sitefooter>Imprint</div>",
        f"<div id=content><div>{ARTICLE_HTML}</div><div><p>About us</p></div></div><div class=main>Imprint</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>3 Comments</h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>",
        f"<div>{ARTICLE_HTML}</div><div>"
        + f"<div><a href=/u>ann</a><p>{SECOND_PARAGRAPH}</div>" * 9
        + "</div>",
        f"<div>{ARTICLE_HTML}<h2>Kommentare (2)</h2><div><p>{COMMENT_TEXT}</div><div><p>{COMMENT_TEXT}</div></div>",
        f"<article>{ARTICLE_HTML}<section>"
        + f"<article><p>{COMMENT_TEXT}</article>" * 2
        + "</section></article>",
        f"<div>{ARTICLE_HTML}</div><div>"
        + f"<article><h3>Also</h3><p>{FIRST_PARAGRAPH} Or, if you like, not.</article>"
        * 2
        + "</div>",
        f"<div><div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</div><div><p>End.</div></div><div>Imprint</div>",
        f"<form><div>{ARTICLE_HTML}</div><button>Send</button></form>",
        f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<div class=cookie-notice><p>{COMMENT_TEXT}</p></div><div hidden><p>{COMMENT_TEXT}</p></div><div>{ARTICLE_HTML}</div>",
        f"<article>{ARTICLE_HTML}<div class=ad>Buy</div>{LINKS}<form><p>Join.</p></form><span class=ad>Now</span></article>",
        f"<article><header><h1>Flood</h1></header><div class=post-body><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>End.</div></article>",
        f"<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section><section><p>End.</section><div>Top</div></div>",
        f"<div>Home</div><div>Flood<br><br>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<br>End.</div>",
        f"<title>a < b</title><script>let p = '</p><p>no';</script><!-- <p>no</p> --><style>p {{}}</style>{ARTICLE_HTML}",
    ],
)
def test_extracts_article_from_various_layouts(page):
    assert main_text(page) == EXPECTED


def test_keeps_article_titled_comments():
    assert (
        main_text(f"<div><h1>Comments</h1><p>{FIRST_PARAGRAPH}</div>")
        == f"Comments {FIRST_PARAGRAPH}"
    )


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p title='a > b'> 1 &lt; 2 &amp;amp;\n\t<b>un</b>even <a href=/x>caf&#233;</a>&nbsp;3 < 4, and so on </p>"
    assert main_text(page) == "1 < 2 &amp; uneven café 3 < 4, and so on"


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<html></html>",
        LINKS,
        f"<nav>Home</nav><footer>{COMMENT_TEXT}</footer>",
        "<p",
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


def test_selects_first_candidate_on_tie():
    assert (
        main_text("<article><p>One.</p></article><article><p>Two.</p></article>")
        == "One."
    )


def test_parses_long_deeply_nested_and_malformed_pages():
    assert main_text(f"<p>{FIRST_PARAGRAPH}" * 30_000) == " ".join(
        [FIRST_PARAGRAPH] * 30_000
    )
    assert main_text("<p>&#" + "9" * 30_000) == "\ufffd"
    assert (
        main_text(
            "<div><b>" * 30_000 + ARTICLE_HTML + "</i>" * 30_000 + "<a x='" * 30_000
        )
        == EXPECTED
    )


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, max_examples=300)
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    pages = spark.createDataFrame(
        [(1, "<p>😀 é"), (1, "<p>😀 é"), (None, ARTICLE_HTML), (2, None)],
        "page_id long, html string",
    )
    pages = with_conflicting_columns(pages).withColumn("text", pages.page_id)
    rows = (
        extract_main_text(pages).select("page_id", "text", "n_chars", "row").collect()
    )
    assert rows == [(1, "😀 é", 3, "extra")] * 2 + [
        (None, EXPECTED, len(EXPECTED), "extra"),
        (2, "", 0, "extra"),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages_without_shuffle(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    result = queries.page_texts(spark, sample_dir)
    expected = {
        page.page_id: extract_article_text(page.html)
        for page in read_table(spark, sample_dir, "pages").collect()
    }
    assert {row.page_id: row.text for row in result.collect()} == expected
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("extract(") == 1
    )
