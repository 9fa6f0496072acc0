"""Main text of deeply nested pages and of pages whose class names describe the layout."""

import time

import pytest

from candela.llm.main_text import extract_main_text

PARAGRAPH = "A long sentence of the article, with commas, and words. " * 5
ARTICLE = f"<p>{PARAGRAPH}</p>" * 3
TEXT = "\n\n".join([PARAGRAPH.strip()] * 3)


@pytest.mark.parametrize("tag", ["div", "span", "li"])
def test_nested_elements_take_seconds(tag):
    start = time.monotonic()
    assert PARAGRAPH.strip() in extract_main_text(f"<{tag}>" * 20_000 + ARTICLE)
    assert time.monotonic() - start < 20


def test_headline_of_the_article_stays():
    page = f'<header class="site-header"><h1>Site</h1></header><article><header class="entry-header"><h1>Headline</h1></header>{ARTICLE}</article>'
    assert extract_main_text(page) == f"Headline\n\n{TEXT}"


def test_wrapper_with_most_of_the_text_stays():
    side = '<div class="sidebar"><p>Other things, and more.</p></div>'
    assert extract_main_text(f'<body><div class="elementor-widget">{ARTICLE}</div><footer>foot</footer></body>') == TEXT
    assert extract_main_text(f'<body><div class="right-sidebar"><div>{ARTICLE}</div>{side}</div></body>') == TEXT


def test_long_comments_go():
    assert extract_main_text(f'<article>{ARTICLE}</article><div class="comments">{ARTICLE * 5}</div>') == TEXT
