"""Test main text extraction on synthetic pages and sample data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardflow.llm import queries
from cardflow.llm.main_text import extract_main_text, with_main_text
from tests.llm.corpus import as_multiset, random_words

FIRST, SECOND, CHATTER = (" ".join(random_words(seed, 60)) for seed in range(3))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND} <a href=x>more</a></p>"
)
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND} more"
FRAGMENTS = "<p> </p> <a <![ <!-- > </ <script> <li> </div> <nav> &# x".split()
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(8)) + "</ul>"
)
NOTICE_HTML = f"<div class=a1><p>{CHATTER[:150]}</p><button>Fine</button></div>"
COMMENT_HTML = (
    f"<div class=c2><div><a href=/u>Reader</a>, 3 May</div><p>{CHATTER}</p></div>"
)
COMMENT_THREAD_HTML = f"<div class=c1><h3>Views</h3>{COMMENT_HTML * 40}</div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><p><a href=/>Top</a>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
        f"<body>{NAV_LINKS_HTML}{ARTICLE_HTML}</body>",
        f"<nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><div id=comments>{f'<p>{CHATTER}' * 9}</div>",
        f"<header><h1>Site</h1></header><div>{CHATTER}</div><article>{ARTICLE_HTML}</article>{NAV_LINKS_HTML}",
        f"<form><div class='page has-sidebar'><main>{ARTICLE_HTML}</main><aside>{CHATTER}</aside></div>",
        f"<article>{ARTICLE_HTML}<div class=adSlot>{CHATTER}</div><form>Name <input></form></article>",
        f"<title>x</title><script>'</p>'</script><p hidden>{CHATTER}<div>{ARTICLE_HTML}<svg><g>y</svg>",
        f"<div>{NAV_LINKS_HTML}</div>{'<div>' * 20_000}{ARTICLE_HTML}",
        f"<div class='post tag-cookies'>{ARTICLE_HTML}</div><aside>{CHATTER * 3}</aside>",
    ],
    ids="divs table flat comments article wrapped inner unread deep topic".split(),
)
def test_extracts_only_article_text(page):
    assert extract_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"{NOTICE_HTML}<div>{NAV_LINKS_HTML}</div><div class=b><div>{ARTICLE_HTML}</div><div>{CHATTER}</div></div>",
        f"{NAV_LINKS_HTML}<div class=b>{ARTICLE_HTML}</div>{COMMENT_THREAD_HTML}{NOTICE_HTML}",
        f"{NOTICE_HTML}<div><h1>Title</h1><div>{ARTICLE_HTML.partition('</h1>')[2]}</div>{COMMENT_THREAD_HTML}</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}{CHATTER}<td>{ARTICLE_HTML}<tr><td>{CHATTER[:90]}</table>",
        f"{NAV_LINKS_HTML}<div class=b>{ARTICLE_HTML.replace('<p>Short', f'</div>{NOTICE_HTML}<div class=b><p>Short')}",
    ],
    ids="sidebar thread inner-thread table interrupted".split(),
)
def test_removes_boilerplate_without_semantic_markup(page):
    assert extract_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("title", ["h1", "h2", "p"])
def test_preserves_all_article_sections(title):
    sections = "".join(
        f"<div><{title}>Part</{title}>{f'<p>{FIRST}' * n}</div>" for n in (1, 9, 2)
    )
    page = (
        f"{NAV_LINKS_HTML}<div><h1>Title</h1><p>{SECOND}</p><div>{sections}</div></div>"
    )
    expected_lines = [
        "Title",
        SECOND,
        *(line for n in (1, 9, 2) for line in ["Part", *[FIRST] * n]),
    ]
    assert extract_main_text(page).splitlines() == expected_lines


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><header><h1> A &amp;\n B</h1></header><p>x<b>y</b>\t&#233;&lt;i&gt;<br>z"
    assert extract_main_text(page) == "A & B\nxy é<i>\nz"
    assert extract_main_text(f"<![odd]>&#{'9' * 5000};") == "\ufffd"


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", '<a b="', "</", "<script>"])
def test_drops_unterminated_markup(unfinished):
    assert extract_main_text(f"<p>Cut short{unfinished * 50_000}") == "Cut short"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_produces_normalized_lines(fragments):
    lines = extract_main_text(" ".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_page_texts_extracts_articles_from_sample_data(spark, sample_rows, folder_of):
    rows = sample_rows("pages", "page_id", "url", "html")
    rows += [
        rows[0],
        (None, None, None),
        (-1, "u", ""),
        (-2, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
    ]
    rows.append((-3, "u", f"<article>{f'<p>{FIRST}' * 5000}</article>"))
    expected = []
    for page_id, url, page in rows:
        article = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        blocks = (html.unescape(block) for block in re.split("<[^>]*>", article))
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page_id, url, text, len(text)))
    assert as_multiset(
        queries.page_texts(spark, folder_of(pages=rows)).collect()
    ) == as_multiset(expected)


def test_overwrites_existing_text_column(spark):
    pages_df = spark.sql("SELECT 7 AS text, '<p>new' AS html, 'kept' AS other")
    assert with_main_text(pages_df).first() == ("new", "<p>new", "kept")
