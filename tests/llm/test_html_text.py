"""Main text of pages built by the test."""

import pytest

from tagscope.llm.html_text import extract_text, main_text

WORDS = "The river rose in the night and by morning the lower fields lay under water again."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body>
    <header><a href="/">Home</a></header><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies on this site.</div>
    <article><header><h1>High &amp; low</h1></header><p>{WORDS}</p><p>Short.</p><ul><li>one<li>two</ul><aside>See also</aside>
    <form><label>Mail</label><input></form><p>{WORDS}<br>Line&nbsp;two &#8364;</p></article>
    <section class="comments"><p>{WORDS} says a reader.</p></section><div class="sidebar"><p>{WORDS}</p></div><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"High & low {WORDS} Short. one two {WORDS} Line two €"


def test_page_without_article_element():
    page = f"<div id=menu><a>a</a><a>b</a></div><div><h2>Head</h2><p>{WORDS}<p>{WORDS}<p>End.</div><div class='ad'>Buy</div>"
    assert main_text(page) == f"Head {WORDS} {WORDS} End."


@pytest.mark.parametrize("names", ["class='has-sidebar'", "class='layout no-sidebar'", "class=widget", "id=search", "class='modal popup'"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_an_element_around_the_article_stays(names, tag):
    article = f"<{tag}><h1>Head</h1><p>{WORDS}</p><p>{WORDS}</p></{tag}>"
    page = f"<body><nav><a>Menu</a></nav><div {names}>{article}<div class=ad>Buy</div></div><div class=sidebar><p>{WORDS}</p></div></body>"
    assert main_text(page) == f"Head {WORDS} {WORDS}"


def test_a_form_around_the_whole_page_stays():
    assert main_text(f"<body><form id=page><div><p>{WORDS}</p><p>{WORDS}</p></div></form></body>") == f"{WORDS} {WORDS}"


def test_sections_and_headings_are_not_judged_by_id():
    sections = "".join(f"<section id='{i}'><h2 id='{i}'>{i}</h2><p>{WORDS}</p></section>" for i in ("related-work", "search-results", "related", "notice"))
    assert main_text(f"<article>{sections}</article>") == " ".join(f"{i} {WORDS}" for i in ("related-work", "search-results", "related", "notice"))


def test_more_comments_than_article():
    comments = f"<article><p>{WORDS} says a reader.</p></article>" * 20
    assert main_text(f"<article><p>{WORDS}</p></article><div class=comments>{comments}</div>") == WORDS
    assert main_text(f"<main><p>{WORDS}</p></main><div id=cookie-notice><p>{WORDS * 9}</p></div>") == WORDS


def test_plain_broken_and_empty_pages(spark):
    pages = [None, "", "<p></p>", "only text", "<b><p>open <i>tags", "<article><p>x</p>" + f"<p>{WORDS}</p>" * 5000, "</div></p>x < y &bogus; &lt;"]
    table = spark.createDataFrame([(i, f"u{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in extract_text(table).collect()}
    assert [found[i]["text"] for i in range(5)] == ["", "", "", "only text", "open tags"]
    assert found[5]["text"].count(WORDS) == 5000
    assert found[6]["text"] == "x < y &bogus; <"
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_end_tags_left_out():
    assert main_text(f"<article><p>{WORDS}</p><ul><li class=ad>Buy<li>First point<li>Second<ul><li>inner</ul><li>Third</ul></article>") == f"{WORDS} First point Second inner Third"
    table = "<table><tr><td class=ad>Buy<td>a<table><tr><td>b</table><tr><th>c<td>d</table>"
    assert main_text(f"<article><p>{WORDS}</p>{table}<dl><dt class=promo>x<dd>y<dt>z</dl></article>") == f"{WORDS} a b c d y z"


def test_header_of_main_and_formulas_stay():
    formula = "<math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></semantics></math>"
    assert main_text(f"<header>Site</header><main><header><h1>Head</h1></header><p>{WORDS}</p><p>So {formula}.</p></main>") == f"Head {WORDS} So x=2."


@pytest.mark.parametrize("name", ["user-comments", "ad-block", "cookie-popup", "article__related", "comments_list", "top-nav", "newsletter-signup-form"])
def test_compound_names_of_other_parts(name):
    assert main_text(f"<article><p>{WORDS}</p><div class='{name}'><p>{WORDS}</p></div><p>{WORDS}</p></article>") == f"{WORDS} {WORDS}"


@pytest.mark.parametrize("name", ["related-work", "search-results", "elementor-widget-container", "no-ads", "with-comments", "footnotes", "adverbs"])
def test_compound_names_of_article_parts(name):
    assert main_text(f"<article><p>{WORDS}</p><div class='{name}'><p>{WORDS}</p></div><p>{WORDS}</p></article>") == f"{WORDS} {WORDS} {WORDS}"
