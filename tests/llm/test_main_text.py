"""Tests for main-text extraction on layouts not seen in training. All pages are synthetic."""

import html
import random
import re

import pytest

from locuslake.llm import jobs
from locuslake.llm.html_blocks import leaf_blocks
from locuslake.llm.main_text import extract_main_text, fit_labeller
from locuslake.llm.page_examples import generate_synthetic_pages
from tests.helpers import assert_rows
from tests.llm.corpora import random_words, read_table_rows

PARAGRAPH = "The river rose through the night, and by morning the lower meadows lay under water."
NEWS_PAGE = f"""<!doctype html><title>Flood</title><body class="has-sidebar">
<div id="cookieNotice"><p>We use cookies to improve your experience.<button>OK</button></div>
<header><h1>The Valley Post</h1><ul><li><a href=/>Home</a><li><a href=/news>News</a></ul></header>
<div class="page-wrapper"><div class="entry-content">
  <h1>Flood&nbsp;&amp; after</h1><p>{PARAGRAPH}<p>No one   was <b>hurt</b>.
  <div class="ad-slot">Boots and buckets at half price, this week only.</div>
  <script>document.write("<p>not text</p>")</script>
  <ul><li>Roads closed<li>School open</ul><p>It&#39;s over.</p></div>
  <section id="comments"><h3>Comments</h3><div><p>I was there. {PARAGRAPH}</p></div></section>
  <aside><h3>Most read</h3><p>Ten ways to keep a cellar dry</p></aside>
  <form><label>Your address <input></label></form>
</div><footer>All rights reserved.</footer>"""
NEWS_TEXT = f"Flood & after\n{PARAGRAPH}\nNo one was hurt.\nRoads closed\nSchool open\nIt's over."
UNLABELED_PAGE = f"""<div><a href=/>Home</a> | <a href=/news>News</a></div>
<div><h1>Flood</h1><p>{PARAGRAPH}</p><p>So it ended.</p></div>
<div><h3>2 comments</h3><div><p>I was there. {PARAGRAPH}</p></div></div>
<div>© 2024 The Post</div>"""


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return fit_labeller(jobs.read_table(spark, str(data_root / "sf0.001"), "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("a<i>b</i> c<br>d<p>e", ["ab c d", "e"]),
        ("<p><b>a<p>b</b></span>c</div>", ["a", "bc"]),
        ("<p>&lt;p&gt; &eacute;&#x1F600;&#" + "9" * 5000 + ";", ["<p> é😀�"]),
        ("<!-- <p>a --><![odd]><style>p{}</style><div hidden><p>b</div>c", ["c"]),
        ("<p hidden>a<p>b", ["b"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=[
        "inline",
        "misplaced",
        "references",
        "unseen",
        "hidden and open",
        "table",
        "deep",
    ],
)
def test_leaf_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


def test_extracts_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page_id, url, page in read_table_rows(
        data_root / "sf0.01", "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.main_texts(spark, str(data_root / "sf0.01")), expected)


@pytest.mark.parametrize(("unnamed_share", "wholly_right"), [(0, 0.95), (1, 0.8)])
def test_exact_match_rate_on_held_out_layouts(labeller, unnamed_share, wholly_right):
    words = random_words(random.Random(10), 3000)
    pages, expected = zip(
        *generate_synthetic_pages(words, 200, seed=99, unnamed_shares=[unnamed_share])
    )
    assert sum(
        map(str.__eq__, labeller.main_texts(pages), expected)
    ) >= wholly_right * len(pages)


def test_extracts_main_text_from_handwritten_and_edge_case_pages(spark, labeller):
    cases = [
        (NEWS_PAGE, NEWS_TEXT),
        (NEWS_PAGE, NEWS_TEXT),
        (UNLABELED_PAGE, f"Flood\n{PARAGRAPH}\nSo it ended."),
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        (f"<article>{f'<p>{PARAGRAPH}' * 5_000}", "\n".join([PARAGRAPH] * 5_000)),
    ]
    pages_df = spark.createDataFrame(
        [(page, "old") for page, _ in cases], "html string, text string"
    )
    assert_rows(extract_main_text(pages_df.coalesce(1), labeller), cases)
