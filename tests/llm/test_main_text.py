"""Main texts of pages made up for the test."""

import time

import pytest

from heatwatch.llm.main_text import extract_main_text, main_text

LONG = "This sentence is long enough to be told from the short labels of a menu or a button."


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("only text &amp; more", "only text & more"),
        (f"<p>{LONG}<p>Short.<br>\n Line", f"{LONG}\n\nShort. Line"),
        (f"<nav><a href=x>Home</a></nav><article><h1>A &lt;title&gt;</h1><p><b>{LONG}<br><p>Yes.</article><footer>{LONG}</footer>", f"A <title>\n\n{LONG}\n\nYes."),
        (f"<body><div class='cookie-notice'>{LONG}</div><div><p>{LONG}</p><ul><li>One<li>Two</ul></div><div id=comments><p>{LONG} {LONG}</p></div>", f"{LONG}\n\nOne\n\nTwo"),
        (f"<script>var x = '<p>{LONG}</p>'</script><main><p>{LONG}</p><p>{LONG}</p></main><form>{LONG}<input></form><!-- {LONG} -->", f"{LONG}\n\n{LONG}"),
        (f"<div>{'<div>' * 3000}<p>{LONG}</p>", LONG),
        (f"<form id=aspnetForm><nav>Home</nav><div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{LONG}\n\n{LONG}"),
        (f"<div class='page has-sidebar'><div><p>{LONG}</p></div><div class=sidebar>{LONG}</div></div>", LONG),
        (f"<div class=widget><article><p>{LONG}</p></article></div><div><a href=x>More</a></div>", LONG),
        (f"<p>{LONG}</p><div id=comments><article>{LONG}</article><article>{LONG}</article></div><main><p>{LONG}</p></main>", f"{LONG}\n\n{LONG}"),
        (f"<p>{LONG}</p><p class='x>{LONG}</p><p>{LONG}</p>", f"{LONG}\n\n{LONG}\n\n{LONG}"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<a x='", '<a x="', "<a x=\"'", "<a ", "<!", "<script ", "<!--", "<a x='>", "id='"])
def test_time_grows_with_the_page_only(piece):
    start = time.perf_counter()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 5


def test_table(spark):
    rows = [(1, f"<p>{LONG}</p>", 1), (1, f"<p>{LONG}</p>", 1), (None, None, 2)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text int")).collect()
    assert [tuple(r) for r in got] == [(1, LONG), (1, LONG), (None, "")]
