import pytest

from tidemark.llm.page_text import extracted, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad">Buy now, a very long advert text</div>
<article><h1>Title &amp; more</h1><p><b>First
 paragraph</b>,<br>with   a break.<p>Second &copy; one.</p><form>Mail <input></form><p>End.</p>
<section id="comments"><p>A reader's long comment on all this</p></section></article>
<aside>Other long stories to read</aside><footer>&copy; us</footer></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == "Title & more\nFirst paragraph, with a break.\nSecond © one.\nEnd."


@pytest.mark.parametrize(
    "page, text",
    [
        ('<div class="layout has-sidebar"><article><p>Text.</p></article></div>', "Text."),
        ('<div class="sidebar"><article><p>Text.</p></article></div>', "Text."),
        ('<form id="search"><div class="banner"><main><p>Text.</p></main></div></form>', "Text."),
        ('<article><h2 id="related">Related work</h2><section id="social-effects"><p>Text.</p></section></article>', "Related work\nText."),
        ('<article><p class="ad">Buy<p>One.<p>Two.</article>', "One.\nTwo."),
        ('<article><p class="ad"><b>Buy<div>One.</div><ul><li class="promo">Buy<li>Two.</ul></article>', "One.\nTwo."),
        ('<article><p>Text.</p><div class="comment-list"><article>Reply</article></div><div class="box main-nav">Menu</div></article>', "Text."),
        ('<article><section id="search"><p>One.</p></section><div id="navigation">Two.</div></article>', "One.\nTwo."),
        ('<article><p>Text.</p><div class="post-comments">Reply</div><p class="user-comment">Reply</p></article>', "Text."),
        ('<article><p>Text.</p><div class="google-ads">Buy</div><div class="share-this">Share</div></article>', "Text."),
        ('<div class="post has-comments"><p>Text.</p><div id="post-comments">Reply</div></div>', "Text."),
        ('<div id="navigation">Menu</div><article><p>Text.</p></article>', "Text."),
        ("<div><p>Text.</p></div><aside><article>Teaser</article></aside>", "Text."),
    ],
)
def test_only_furniture_is_left_out(page, text):
    assert main_text(page) == text


def test_densest_region_without_article_mark():
    links = "".join(f"<a href=x>{i}</a> " for i in range(30))
    text = "<p>A paragraph of running text that goes on for a while.</p><p>Short.</p>" * 5
    page = f"<body><div>{links}</div><div class='text'>{text}</div><div>{links}</div></body>"
    assert main_text(page) == "\n".join(["A paragraph of running text that goes on for a while.", "Short."] * 5)


def test_lead_in_its_own_region_and_sibling_articles_stay():
    lead, body = "A lead paragraph that says what the story is about.", ["A paragraph of running text that goes on for a while."] * 20
    links = "".join(f"<a href=x>{i}</a> " for i in range(30))
    parts = f"<div>{lead}</div><div>{''.join(f'<p>{p}</p>' for p in body)}</div>"
    assert main_text(f"<body><div>{links}</div><div>{parts}</div></body>") == "\n".join([lead, *body])
    assert main_text(f"<body>{links}<article>{lead}</article><article>{body[0] * 5}</article><article>Short.</article></body>") == "\n".join(
        [lead, body[0] * 5, "Short."]
    )


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("<p></p>", ""), ("just text", "just text"), ("<article><p>cut &am", "cut &am")])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_very_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "x") == "x"
    assert len(main_text("<article>" + "<p>word word</p>" * 20_000)) == 20_000 * 10 - 1


def test_column(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None)], "page_id long, html string")
    assert {r.page_id: r.text[:5] for r in pages.select("page_id", extracted(pages["html"]).alias("text")).collect()} == {1: "Title", 2: ""}
