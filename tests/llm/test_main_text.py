"""Test main-text extraction on synthetic HTML pages."""

import html
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import random_text, sort_rows, with_clashing_columns
from tests.support import make_df
from tractwise.llm.main_text import (
    STOP_WORDS,
    BlockThresholds,
    BlockLabel,
    extract_main_text,
    main_text,
)

FIRST_PARAGRAPH = (
    "The river rose in the night and the people of the town went up to the hill. " * 3
    + "One."
)
SECOND_PARAGRAPH = (
    "By the morning it had gone down, and they came back to look at the damage. " * 3
    + "Two."
)
ASIDE_TEXT = (
    "This is what one of our readers had to say about it, and it is not the article. "
    * 3
)
MEDIUM_SENTENCE = (
    "It is a sentence of some length that has all of the usual small words in it."
)
KEYWORDS = (
    "flood river town weather insurance sandbags pumps forecast rainfall levee archive"
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a> (3)</ul>'


def test_classifies_unmarked_blocks_by_words_and_neighbours():
    page = f"""<div>Daily Paper</div>{MENU_HTML}<div>{MEDIUM_SENTENCE}</div>{MENU_HTML}
        <div><h2>Flood</h2></div><div><p>{FIRST_PARAGRAPH}<p>Short.</p><div>Also short.</div><p>{SECOND_PARAGRAPH}
        <p>{MEDIUM_SENTENCE}</p><p>The end.</p></div><div>Buy boots</div><div>{KEYWORDS}</div><p>Imprint"""
    assert (
        main_text(page)
        == f"Flood {FIRST_PARAGRAPH} Short. Also short. {SECOND_PARAGRAPH} {MEDIUM_SENTENCE} The end."
    )


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{ASIDE_TEXT}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form")
        ),
        f'<section id="comments"><article><p>{ASIDE_TEXT}</p></article></section>',
        f'<DIV CLASS="cookie-notice x"><div>{ASIDE_TEXT}</div>{ASIDE_TEXT}</DIV>',
        f"<p class=ad>{ASIDE_TEXT}",
        f'<div style="display: none">{ASIDE_TEXT}</div><div hidden>{ASIDE_TEXT}</div>',
        f'<script>var a = "</p><p>{ASIDE_TEXT}";</SCRIPT><style>p > b {{}}</style><!-- <p>{ASIDE_TEXT} -->',
        f'<p><a href="/next">{ASIDE_TEXT}</a></p>',
        f'<div id="rightSidebar">{ASIDE_TEXT}</div><ol class="commentlist"><li>{ASIDE_TEXT}</ol>',
        f"<div><h3>2 Comments</h3><div><h4>Ann</h4><p>{ASIDE_TEXT}</div><div>{ASIDE_TEXT}</div></div>",
    ],
    ids=range(13),
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_that_resembles_prose(furniture, wrapper):
    article = f"<{wrapper}><p>{FIRST_PARAGRAPH}</p>{furniture}<p>Short.</p><p>{SECOND_PARAGRAPH}</p></{wrapper}>"
    assert (
        main_text(f"{furniture}{article}{furniture}")
        == f"{FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"{MENU_HTML}<article><h1>Hi</h1><p>So.</article><p>{ASIDE_TEXT}", "Hi So."),
        (
            f"<main>Teaser<article><p>{random_text(1, 90)}</p></article></main>",
            random_text(1, 90),
        ),
        (
            "<article><header><h1><a href=/>Hi</a></h1>By me</header>So.<footer>Tags",
            "Hi So.",
        ),
        (
            f'<form><div class="sidebar-left"><main><p>So.</p>{MENU_HTML}</main></div></form>',
            "So.",
        ),
        (
            f"<article>Read this next</article>{MENU_HTML}<div><p>{FIRST_PARAGRAPH}</p></div>",
            FIRST_PARAGRAPH,
        ),
        (
            "<article>a<b>b</b>c<br>d&nbsp;\n e<!-- x -->f &amp;lt; 1 < 2 &#233;",
            "abc d ef &lt; 1 < 2 é",
        ),
        (
            '<article><p title="a>b">x <span class="ad">Buy</span> y<img alt=it\'s>z</b></p>',
            "x yz",
        ),
        ('<article class="post tag-cookies"><p>So.</p></article>', "So."),
        (f"<title>Only a title</title>{MENU_HTML}", ""),
        (
            f"<article><h1>Hi</h1>So.</article><article><h2>Next</h2>{ASIDE_TEXT}</article>",
            "Hi So.",
        ),
        (
            f"<article>{FIRST_PARAGRAPH}</article><article>{SECOND_PARAGRAPH}</article><article>Up",
            f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
        (
            f"<article>So.<h2>Comments (1)</h2>{ASIDE_TEXT}<h2>Update</h2>More.",
            "So. Update More.",
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<div><h2>Leave a reply</h2></div><div>{ASIDE_TEXT}</div>",
            FIRST_PARAGRAPH,
        ),
        (
            "<article><h1>Comments</h1><h2>Comments in C</h2>So.",
            "Comments Comments in C So.",
        ),
        (
            f"<div>{MEDIUM_SENTENCE}</div><div><h1>Hi</h1><p>{KEYWORDS}</div>{MEDIUM_SENTENCE}",
            f"Hi {KEYWORDS}",
        ),
        (
            f"<div><h1>Daily Paper</h1>All the news</div>{MENU_HTML}<div><p>{FIRST_PARAGRAPH}</div>",
            FIRST_PARAGRAPH,
        ),
    ],
    ids=range(16),
)
def test_extracts_text_from_markup(page, text):
    assert main_text(page) == text


ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout sidebar-right"><h1>Hi</h1>{ARTICLE_HTML}</div>',
        f'<div class="sidebar-left"><div><h1>Hi</h1>{ARTICLE_HTML}</div><div id="sidebar">{ASIDE_TEXT * 9}',
        f'<div class="content-sidebar-wrap"><article><h2>Hi</h2>{ARTICLE_HTML}</article></div>',
        f'<article class="post comments-open"><h2>Hi</h2>{ARTICLE_HTML}</article>',
        f'<article><h1>Hi</h1><p>{FIRST_PARAGRAPH}</p><section id="social-impact">{SECOND_PARAGRAPH}</section>',
        f'<article><section id="related-work"><h2>Hi</h2></section>{ARTICLE_HTML}</article>',
        f"<article><header><div><h1>Hi</h1></div><p>By me</p></header>{ARTICLE_HTML}</article>",
        f'<article><pre><span class="hljs-comment">Hi</span></pre>{ARTICLE_HTML}</article>',
        f'<main><h1>Hi</h1>{ARTICLE_HTML}<div id="disqus_thread"><p>{ASIDE_TEXT * 9}</p></div></main>',
        f"<main><h1>Hi</h1><article>{ARTICLE_HTML}</article></main>",
    ],
    ids=range(10),
)
def test_treats_tag_class_and_id_names_as_hints(page):
    assert main_text(f"{MENU_HTML}{page}") == f"Hi {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def reference_main_text(blocks: list[tuple[str, bool]]) -> str:
    def classify_block(text: str, is_link: bool) -> str:
        words = text.lower().replace(".", "").replace(",", "").split()
        stop_word_density = sum(word in STOP_WORDS for word in words) / len(words)
        if is_link or (len(text) >= 70 and stop_word_density < 0.12):
            return "bad"
        if len(text) < 70:
            return "short"
        return "good" if len(text) >= 200 and stop_word_density >= 0.2 else "likely"

    labels = [classify_block(*block) for block in blocks]
    if "good" not in labels:
        labels = [label.replace("likely", "good") for label in labels]

    def is_content(index: int) -> bool:
        sides = labels[:index][::-1], labels[index + 1 :]
        neighbours = [
            next((label for label in side if label in ("good", "bad")), "")
            for side in sides
        ]
        min_good_neighbours = {"good": 0, "likely": 1, "short": 2, "bad": 3}[
            labels[index]
        ]
        return neighbours.count("good") >= min_good_neighbours

    return " ".join(text for index, (text, _) in enumerate(blocks) if is_content(index))


WORDS = st.builds(
    lambda num_stop_words, num_other_words: " ".join(
        ["the"] * num_stop_words + ["levee"] * num_other_words
    ),
    st.integers(0, 14),
    st.integers(1, 50),
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(WORDS, st.sampled_from([False, False, False, True])), max_size=12
    )
)
def test_generated_layouts_match_reference_implementation(blocks):
    fragments = (
        f'<a href="/">{text}</a>' if is_link else text for text, is_link in blocks
    )
    assert main_text(
        "".join(f"<div>{text}</div>" for text in fragments)
    ) == reference_main_text(blocks)


def test_no_block_is_dropped_before_classification(monkeypatch):
    monkeypatch.setattr(BlockThresholds, "classify", lambda *_: BlockLabel.CONTENT)
    assert (
        main_text("<nav>a</nav><div class=ad>b</div><article>c</article><p>d")
        == "a b c d"
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_extracts_arbitrary_article_text(paragraphs):
    body = "".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs)
    page = f"<nav>{MENU_HTML}</nav><article>{body}</article><footer>x</footer>"
    assert main_text(page) == " ".join(" ".join(paragraphs).split())


@pytest.mark.parametrize(
    "piece", ["<a", "<!--", "<div>", "</p>", "<![x", "<a b='", "&#9", "9", "<h1>"]
)
def test_parses_pathological_pages_in_linear_time(piece):
    start_time = time.process_time()
    main_text("<article>&#" + piece * 50_000)
    assert time.process_time() - start_time < 5


def test_returns_one_output_row_per_input_row(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}" * 2_000
    rows = [
        (1, "u", "<article>é"),
        (1, "u", "<article>é"),
        (None, None, None),
        (2, "v", ""),
    ]
    df = make_df(
        spark, "page_id bigint, url string, html string", [*rows, (3, "w", long_page)]
    )
    df = with_clashing_columns(df).withColumn("text", df.url)
    assert sort_rows(extract_main_text(df)) == sort_rows(
        [(1, "u", "é")] * 2
        + [
            (None, None, ""),
            (2, "v", ""),
            (3, "w", " ".join([FIRST_PARAGRAPH] * 2_000)),
        ]
    )
    assert extract_main_text(df.limit(0)).isEmpty()
