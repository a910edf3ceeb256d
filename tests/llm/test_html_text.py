"""Tests for main-text extraction on synthetic HTML pages with known article text."""

import pytest

from tallyhouse.llm.html_text import extract_main_text, extract_page_text
from tests.llm.support import (
    assert_clashing_columns_preserved,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

FIRST, SECOND, OTHER = (generate_text(seed, 60) for seed in (1, 2, 3))
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4)) + "</ul>"
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short one.<h2>Part two</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = "\n\n".join(
    ["Title", FIRST, "Short one.", "Part two", SECOND, "The end."]
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU_HTML}<p>Log in</div><div>{BODY_HTML}</div><div>Share this</div>{MENU_HTML}<p>© 2020 X",
        f"<header><h1>Site</h1></header><nav>{OTHER}</nav><article>{BODY_HTML}</article><p>{OTHER}</p>",
        f"<main>{BODY_HTML}<aside>{OTHER}</aside><form><p>{OTHER}</form></main><footer>{OTHER}",
        f'<div class="cookieNotice">{OTHER}</div><div>{BODY_HTML}</div><div id="comments"><p>{OTHER}',
        f'<article>{BODY_HTML}{MENU_HTML}<div class="comments"><article>{OTHER}</article></div></article>',
        f'<body class="sidebar"><form><div class="has-sidebar"><article>{BODY_HTML}</article></div>',
        f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>Imprint</table>",
        f'<title>T</title><script>a="</p>{OTHER}"</script><!-- {OTHER} -->{BODY_HTML}<p hidden>{OTHER}',
        f'<div>{BODY_HTML}</div><div><article><a href="/1">One</a></article><article>Two</article>',
        f"<div>{MENU_HTML}{BODY_HTML}{MENU_HTML}<div>Share this</div></div>",
        f"{MENU_HTML}<div>{BODY_HTML}</div><div><div><b>A reader</b><p>{OTHER}</p></div></div>",
        f'<p>{OTHER}</p><h1>Title</h1><div class="story-body">{BODY_HTML.partition("</h1>")[2]}</div>',
        f'<![endif]><![odd[ x ]]></span>{BODY_HTML}<a href="broken',
    ],
)
def test_extracts_article_from_each_template(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("tag", ["main", "div"])
def test_prefers_main_content_over_single_teaser(tag):
    main_content = f"<{tag}>{BODY_HTML}</{tag}>"
    teaser = "<article><p>Read this next.</p></article>"
    assert (
        extract_page_text(main_content + teaser)
        == extract_page_text(teaser + main_content)
        == ARTICLE_TEXT
    )


def test_keeps_short_article_surrounded_by_boilerplate():
    assert (
        extract_page_text(
            f"{MENU_HTML * 5}<article><p>Closed today.</p></article>{MENU_HTML}"
        )
        == "Closed today."
    )


def test_short_blocks_inherit_class_of_nearest_classified_neighbours():
    short_blocks = "<div><div>Yes.</div><div>Quite.</div></div>"
    assert (
        extract_page_text(f"<p>{FIRST}</p>{short_blocks}<p>{SECOND}</p>").count("\n\n")
        == 3
    )
    assert (
        extract_page_text(f"<p>{FIRST}</p>{MENU_HTML}{short_blocks}{MENU_HTML}")
        == FIRST
    )
    assert extract_page_text(f"<p>{FIRST}</p>{short_blocks}{MENU_HTML}") == FIRST


def test_long_blocks_require_stop_words_unless_language_has_no_stoplist():
    keywords = " ".join(f"keyword{n}" for n in range(40))
    assert extract_page_text(f"<p>{FIRST}</p>{MENU_HTML}<p>{keywords}</p>") == FIRST
    assert extract_page_text(f"{MENU_HTML}<p>{'山' * 200}</p>") == "山" * 200


def test_normalises_only_html_entities_and_whitespace():
    page = "<article><p> a&amp;b&#233;\n <b>c</b>d<br>e &lt;p&gt;<br> <br>f</p><p>f</p></article>"
    assert extract_page_text(page) == "a&bé cd e <p>\n\nf\n\nf"


def test_handles_null_duplicate_long_and_deeply_nested_pages(spark):
    pages = [
        None,
        "",
        BODY_HTML,
        BODY_HTML,
        f"<p>{FIRST}" * 3_000,
        "<div>" * 20_000 + BODY_HTML,
    ]
    pages_df = spark.createDataFrame(enumerate(pages), "page_id INT, html STRING")
    result = collect_sorted_rows(
        extract_main_text(with_conflicting_columns(pages_df, "text")), "page_id"
    )
    expected = [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join([FIRST] * 3_000),
        ARTICLE_TEXT,
    ]
    assert [row["text"] for row in result] == expected
    assert_clashing_columns_preserved(result)
