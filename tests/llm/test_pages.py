from __future__ import annotations

import time

import pytest

from cartwright.llm.pages import extract_text, read_page

# Pages below are made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
<article><header><h1>A &lt;b&gt;  title</h1></header><p><b>One<br>two &amp; <i>thr</i>ee<p>Four
 five<div class="ad box">Buy</div><script>if (a < b) "</p>"</script><form>Mail <input></form>
<!-- <p>gone</p> --><section id="comments"><article><p>First!</p></article></section><p>End</article>
<aside>Side</aside><footer>&copy; us</footer></body></html>"""


def test_reads_the_article_only():
    assert read_page(PAGE).blocks == ["A <b> title", "One two & three", "Four five", "End"]


def test_recurring_parts_of_a_site_go(spark):
    rows = [(i, f"https://a.example/{i}", f"<div>Follow us</div><div><p>Text {i}</p><p>Same words</p></div>", "x") for i in range(30)]
    rows += [(99, "https://b.example/", "<div>Follow us</div>", "x"), (100, None, None, "x"), (101, "", "", "x"), (102, "//", "plain  text", "x")]
    rows += rows[:1]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert [texts[i] for i in range(30)] == [f"Text {i}\nSame words" for i in range(30)]
    assert [texts[i] for i in (99, 100, 101, 102)] == ["Follow us", "", "", "plain text"]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_an_article_on_many_pages_stays(spark):
    rows = [(f"https://a.example/{i}", f"<nav>{i}</nav><article><h1>Same</h1><p>Words</p></article>") for i in range(20)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.text for r in got} == {"Same\nWords"}


def test_elements_around_the_content_stay():
    text = "<p>One two three four</p><p>Five six seven</p>"
    for page in (
        f'<div class="layout has-sidebar"><article>{text}</article></div>',
        f'<div class="sidebar"><article>{text}</article><nav>Home</nav></div>',
        f'<form action="/"><div class="menu"><a href="/">Home and away</a></div><div>{text}</div><select><option>1</select></form>',
        f'<article><div class="content related">{text}</div><div class="share">Share</div></article>',
        f'<article>{text}</article><section id="comments"><article>A comment that is longer than the whole article by far, and more</article></section>',
    ):
        assert read_page(page).blocks == ["One two three four", "Five six seven"], page


def test_names_count_as_a_whole():
    page = '<article><p>One<h2 id="Social_impact">Two</h2><section id="related-work"><p>Three</section><h2 id="search">Four</h2><p>Five<div class="x related">Six</div></article>'
    assert read_page(page).blocks == ["One", "Two", "Three", "Four", "Five"]


def test_recurring_paragraphs_of_articles_go(spark):
    again = "<article><h2>Again</h2><p>Published on every page</p></article>"
    rows = [(i, f"https://a.example/{i}", f"<article><p>Text {i}</p><ul><li>Point {i}</li><li>Write to us</li></ul><p>Read more here</p></article>{again}") for i in range(30)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text {i}\nPoint {i}\nWrite to us\nAgain\nPublished on every page" for i in range(30)}


@pytest.mark.parametrize("page", [
    "<head><title>T</title><meta charset=x><body><p>One<p>Two",
    "<head><title>T</title><p>One</p><p>Two</p>",
    "<head><title>T</title>One<p>Two",
    "<article><button>Buy<p>One</p><p>Two</p></article>",
    "<p><svg-icon name=x></svg-icon>One</p><title-bar></title-bar><p>Two</p>",
    "<svg/><p>One</p><svg><title>T</title><text>No</text></svg><p>Two",
    '<p title="a > b">One</p><p class="x>Two</p>',
    '<p data-more="<b>more</b>">One</p><a href=\'x">Two</a>',
])
def test_broken_pages_keep_their_text(page):
    assert read_page(page).blocks[-2:] == ["One", "Two"]


def test_recurring_cells_and_items_of_articles_stay(spark):
    page = "<article><h1>Shirt {i}</h1><table><tr><td>Colour</td><td>Red</td></tr></table><ul><li>English</li></ul></article>"
    rows = [(i, "https://shop.example/", page.format(i=i)) for i in range(40)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Shirt {i}\nColour\nRed\nEnglish" for i in range(40)}


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a '>", "<div>", "<div>x", "<!-", "</p><i>", '<p class="'])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    read_page(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8
