"""Main text of invented pages."""

import time

import pytest

from tavola.llm.html_text import main_text, with_main_text

FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{a:b}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu one</a></li><li><a href="/b">Menu two</a></li></ul></nav><!-- ad > 1 --><div class="ad">Buy this now, it is a very good offer.</div>
{}<footer>&copy; example &middot; Some closing words that go on for long.</footer></body></html>"""
PROSE = "Plain words of an article that tell a story, one after another. " * 4


def test_article_without_what_surrounds_it():
    page = FRAME.format("<article><h1>A &amp;amp; B</h1><p><b>First\n  line.<br><p>x &lt; y, <a href='/q'>linked</a> text.</p><p></p><p>Last</article>")
    assert main_text(page) == "A &amp; B\n\nFirst line.\n\nx < y, linked text.\n\nLast"
    assert main_text(page.replace("</body></html>", "")) == main_text(page)


def test_article_marked_by_density_alone():
    story = f"<div><div id='x'><h2>Head</h2><p>{PROSE}</p><p>{PROSE}</p><ul><li>one<li>two</ul></div></div>"
    links = "<div>" + "<a href='/x'>more</a> " * 20 + "</div>"
    comments = "<section class='comments'><p>" + PROSE * 5 + "</p></section>"
    text = main_text(FRAME.format(story + links + comments))
    assert text == "\n\n".join(["Head", PROSE.strip(), PROSE.strip(), "one", "two"])


def test_wrappers_with_marked_names_keep_their_article():
    for start, end in (('<form id="aspnetForm">', "</form>"), ('<div class="layout has-sidebar">', "</div>"), ('<div class="no-ads">', "</div>"),
                       ('<div class="widget">', "</div>")):
        assert main_text(FRAME.format(f"{start}<article><p>{PROSE}</p></article>{end}")) == PROSE.strip()
        assert main_text(FRAME.format(f"{start}<div><p>{PROSE * 4}</p><p>{PROSE * 4}</p></div>{end}")) == "\n\n".join([(PROSE * 4).strip()] * 2)
    comment = f"<div class='comments'><article><p>{PROSE * 9}</p></article></div>"
    assert main_text(FRAME.format("<article><p>Short.</p></article>" + comment)) == "Short."


def test_article_in_several_sections():
    part = lambda name: "<div>" + f"<p>{name} {PROSE}</p>" * 4 + "</div>"
    links = "<div>" + "<a href='/x'>more</a> " * 10 + "</div>"
    page = f"<body><div><h2>Title</h2>{part('one')}{links}<h3>Next</h3>{part('two')}</div>{links}</body>"
    assert main_text(page) == "\n\n".join(["Title", *[f"one {PROSE.strip()}"] * 4, "Next", *[f"two {PROSE.strip()}"] * 4])


def test_short_article_and_odd_pages(spark):
    assert main_text(FRAME.format("<article><p>Hi.</p></article>")) == "Hi."
    assert main_text("no tags at all, a < b") == "no tags at all, a < b"
    assert main_text("<p title='unclosed>text") == "<p title='unclosed>text"
    assert main_text("<script>only code") == ""
    long = "word " * 200_000
    rows = [(1, None, "u"), (2, "", "u"), (3, f"<article><p>{long}</p></article>", "u"), (None, "<p>x</p>", None)] + [(4, "<p>same", "u")] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((r.page_id or 0, r.text) for r in with_main_text(pages).collect())
    assert got == [(0, "x"), (1, ""), (2, ""), (3, long.strip()), (4, "same"), (4, "same")]
    assert with_main_text(pages.limit(0)).count() == 0


COMMENTS = f"<p>{PROSE}</p>" * 12


@pytest.mark.parametrize("page", [
    "<article><p>Short.</p></article><section class='reader-comments'>" + COMMENTS + "</section>",
    "<div id='content'><p>Short.</p></div><div id='comments-section'>" + COMMENTS + "</div>",
    "<main><p>Short.</p><div class='ad-slot'>Buy.</div><div class='newsletter-signup'>Join.</div><ul class='comment-list'><li>No.</ul></main>",
    "<main><p>Short.</p><div class='adSlot'>Buy.</div><article class='comment'><p>No.</p></article></main>" + COMMENTS,
    "<article><p>Short.</p></article><div>" + COMMENTS + "</div>",
    "<aside><article><p>A teaser</p></article></aside><main><p>Short.</p></main>",
    "<div class='post comments-open has-sidebar'><article><p>Short.</p></article></div>",
])
def test_article_survives_longer_neighbours(page):
    assert main_text(FRAME.format(page)) == "Short."


def test_all_of_the_densest_article_is_kept():
    teaser = "<article class='teaser'><p>See more.</p></article>"
    story = f"<article><header><h1>Head</h1></header><p>{PROSE}</p><article><p>Box</p></article><p>End</p></article>"
    assert main_text(FRAME.format(teaser * 9 + story + teaser)) == "\n\n".join(["Head", PROSE.strip(), "Box", "End"])


@pytest.mark.parametrize("part", ["<a ", "<div>", "<li><ul>", "<div>x</p>", "<a x='\">\" ", "<!x", "<!--", "<", "<p class=", "<article>", "&#", "</x"])
def test_time_grows_in_step_with_the_page(part):
    def seconds(size):
        page, start = part * (size // len(part)) + "<p>end", time.process_time()
        main_text(page)
        return time.process_time() - start

    assert min(seconds(800_000) for _ in range(2)) < 16 * min(seconds(100_000) for _ in range(3)) + 0.1


def test_character_references_of_any_length():
    assert main_text("<p>&#" + "0" * 50_000 + "65; &#" + "9" * 50_000 + "; &#x41; &amp;</p>") == "A \ufffd A &"
