"""Article text of made-up pages."""

from roadtally.llm.page_text import article_text, extract_articles

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{a:b}}</style>
<script>var t="</p><article>";</script></head><body class="page main">
<header><h2>Site</h2></header><nav><ul><li><a href="/a>b">Menu {n}</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>hidden</p> -->
<article><h1>Title&nbsp;{n}</h1><p><b>First {n}<br>  line
&lt;b&gt;</p><div class="ad">Buy!</div><p>Second <i>par</i>t {n}<form><input>Mail</form>
<ul><li>item</li></ul><div><div class="share">Share</div>Read on with us</div></article>
<aside>Side</aside><section id="comments"><article class="comment"><p>Nice</p></article></section>
<footer>&copy; Site</footer></body></html>"""


def test_only_the_article_is_left():
    want = "Title 7\nFirst 7 line <b>\nSecond part 7\nitem\nRead on with us"
    assert article_text(PAGE.format(n=7)) == want
    assert article_text("") == "" and article_text("plain  text") == "plain text"
    assert article_text("<p>a<nav>menu</nav><p>b &amp; c") == "a\nb & c"
    assert article_text('<div class="x>y">a</div>b') == "a\nb"


def test_without_an_article_element_the_template_is_left_out(spark):
    plain = "<html><body><p>Welcome to our site</p><p>Own text {n}</p><p>Bye</p><p>More {n}"
    rows = [(i, f"http://a.example/{i}", plain.format(n=i)) for i in range(12)]
    rows += [(i, f"http://c.example/{i}", PAGE.format(n=i)) for i in range(20, 32)]
    rows += [(50, "http://b.example/", plain.format(n=50)), (51, None, None), (52, "x", "<p>q")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r["page_id"]: r["text"] for r in extract_articles(spark, pages).collect()}
    assert all(text[i] == f"Own text {i}\nMore {i}" for i in range(12))
    # Lines that all pages of the host have belong to its template, also inside the article.
    assert all(text[i] == f"Title {i}\nFirst {i} line <b>\nSecond part {i}" for i in range(20, 32))
    assert text[50].startswith("Welcome") and text[51] == "" and text[52] == "q"
    assert extract_articles(spark, pages.limit(0)).count() == 0


def test_names_and_closed_elements_do_not_lose_the_article():
    assert article_text('<div class="content has-sidebar"><article><p>Real text</p></article></div>'
                        "<aside><article>Teaser</article></aside>") == "Real text"
    assert article_text('<article><p>One</p><svg class="i"/><p>Two</p><svg><text>x</text></svg>'
                        "<p>Three</article>") == "One\nTwo\nThree"
    assert article_text('<form id="page"><article>Text</article></form>') == "Text"


def test_the_template_tells_menus_and_names(spark):
    page = ("<body><main><ul><li>Home</li><li>About us</li></ul><p>Text {n}</p>"
            '<div class="ad">Buy {n}</div>{more}</main></body>')
    more = '<section class="related-work"><p>Earlier studies</p></section>'
    rows = [(i, "http://a.example/", page.format(n=i, more=more if i == 3 else ""), "x")
            for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, marks string")
    found = extract_articles(spark, pages)
    assert found.columns == [*pages.columns, "text"]
    text = {r["page_id"]: r["text"] for r in found.collect()}
    assert text == {i: f"Text {i}" + ("\nEarlier studies" if i == 3 else "") for i in range(12)}
