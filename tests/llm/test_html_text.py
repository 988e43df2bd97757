"""Main texts of small pages, all made up for the tests."""

from __future__ import annotations

import time

import pytest

pytest.importorskip("seiscut.llm")

LONG = "The town has a new bridge, and it is open to all who want to cross the river on foot or by bicycle."
MORE = "It was built in two years by a team of forty people, most of them from the villages on the other side."


@pytest.mark.parametrize(
    "extra",
    [
        f'<div id="comments"><article class="comment-body"><p>{MORE}</p></article></div>',
        f'<article class="comment"><p>{MORE}</p></article>',
        f'<aside class="related"><article><p>{MORE}</p></article></aside>',
        f'<div class="cookie-banner"><p>{MORE}</p></div>',
        f"<footer><p>{MORE}</p></footer>",
    ],
)
def test_other_articles_and_notices_are_left_out(extra):
    from seiscut.llm.html_text import main_text

    assert main_text(f"<body><article><p>{LONG}</p></article>{extra}</body>") == LONG
    assert main_text(f"<body>{extra}<main><article><p>{LONG}</p></article></main></body>") == LONG


def test_article_paragraphs_stay_whatever_their_links_and_names():
    from seiscut.llm.html_text import main_text

    linked = f'<p><a href="/1">{LONG}</a> {MORE}</p><p class="share-price">The share costs ten crowns.</p><p class="advert">Buy now!</p>'
    assert main_text(f"<article>{linked}</article>") == f"{LONG} {MORE}\n\nThe share costs ten crowns."


def test_density_decides_without_a_marked_article():
    from seiscut.llm.html_text import main_text

    menu = "".join(f'<p><a href="/{i}">A page with a link to it and to the others {i}, which is long enough to tell</a></p>' for i in range(3))
    assert main_text(f"<body><div>{menu}</div><h1>Bridge</h1><div>{LONG}</div><div>{MORE}</div><div>Short.</div></body>") == f"Bridge\n\n{LONG}\n\n{MORE}\n\nShort."


@pytest.mark.parametrize("part", ["<a ", '<a "', "<title>", '<a b="<i>" ', "<", "<!", "<a '>\"", "</a ", "<p class=", "<aaaa"])
@pytest.mark.parametrize("end", ["", ">", "'>"])
def test_broken_pages_take_time_in_proportion(part, end):
    from seiscut.llm.html_text import main_text

    start = time.process_time()
    main_text(f"<article><p>{LONG}</p></article>" + part * (1_000_000 // len(part)) + end)
    assert time.process_time() - start < 5  # a second or two; hours if every tag looked through the whole page


def test_an_open_quote_does_not_hide_the_rest():
    from seiscut.llm.html_text import main_text

    assert main_text(f'<article><p>{LONG}</p><p class="x>{MORE}</p></article>') == f"{LONG}\n\n{MORE}"
