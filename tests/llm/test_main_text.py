"""Articles taken from small made-up pages."""

import time

import pytest

from stationstream.llm.main_text import extract_main_text, main_text

LONG = "Some words, and more words, that read like an article and go on for a while. " * 3

PAGES = [
    (None, ""),
    ("", ""),
    ("<p>", ""),
    (f"<nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p>{LONG}<p>Two\n  lines<br>here</article><footer>&copy; us</footer>", f"Title & more\n{LONG.strip()}\nTwo lines here"),
    (f"<div class='sidebar'><p>{LONG}</p></div><div id=main><p>{LONG}</p><form>Name</form><div class='ad'>Buy</div><p>End, really.</p></div>", f"{LONG.strip()}\nEnd, really."),
    (f"<script>var a='<p>{LONG}</p>'</script><div><p>{LONG}</p></div><div class=comments><p>{LONG}</p></div><div cla", LONG.strip()),
    ("<article><p>Short.</p></article>", "Short."),
    (f"<div class='has-sidebar'><article><p>{LONG}</p></article><div class='sidebar'><p>Buy</p></div></div>", LONG.strip()),
    (f"<div id='content-sidebar-wrap'><main><p>Short.</p></main></div><div class='related'><p>{LONG}</p></div>", "Short."),
    (f"<form><div class='menu'>Home</div><div><p>{LONG}</p></div><div class='comments'><article><p>Nice.</p></article></div></form>", LONG.strip()),
    (f"<div><p>{LONG}</p></div><div class='comments'><p>{LONG}</p><p>{LONG}</p></div>", LONG.strip()),
    (f"<div><h1>Title</h1><p>Intro</p><div>{LONG}</div></div>", f"Title\nIntro\n{LONG.strip()}"),
    (f"<div><h1>Title</h1>Loose<section><div><p>{LONG}<p>{LONG}</div></section><section><p>Short end.</p></section><ul><li><a href='/'>Home</a></ul></div>",
     f"Title\nLoose\n{LONG.strip()}\n{LONG.strip()}\nShort end."),
    ('<p title="x>Hello</p><p>World</p>', "Hello\nWorld"),
    (f"<article>{'<div>' * 9}<p>{LONG}</p>{'</div>' * 9}</article><p>Beside.</p>", LONG.strip()),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_article(page, text):
    assert main_text(page) == text


def test_all_rows_stay(spark):
    pages = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(PAGES)], "page_id long, html string, text string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [text for _, text in PAGES]
    assert extract_main_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "Deep.", "<div class=ad>" * 50_000 + "Deep.", "<b>" * 50_000 + "<div>x</div>y" * 20_000,
                                  "<div>" * 50_000 + "</section>" * 50_000 + "Deep.", "<li>x<ul>" * 30_000])
def test_time_grows_with_the_page_only(page):
    begun = time.process_time()
    main_text(page)
    assert time.process_time() - begun < 10
