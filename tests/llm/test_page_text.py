"""Main text of made-up pages, with furniture, broken markup and a shared host."""

import time

from catload.llm import page_text as P

LONG = "The river runs past the old mill and turns south before the bridge. " * 4


def page(body, extra=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><script>var a = '</p>';</script></head><body class='no-sidebar'><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            f"<div class='cookie-notice'>We use cookies {LONG}</div>{body}{extra}<footer>&copy; host</footer></body></html>")


def test_extraction():
    text = " ".join(LONG.split())
    html = page(f"<article class='post12'><h1>A &amp; B</h1><p>{LONG}<br>x<b>y</b>z &lt;tag&gt;<p><b>open {LONG}<form>Name <input></form><div class='comments'><p>Nice! {LONG * 9}</p></div></article>",
                f"<aside>{LONG}</aside><div class='ad'>Buy</div>")
    assert P.extract(html) == f"A & B {text} xyz <tag> open {text}"
    assert P.extract(page(f"<div class='wrap'><div class='story-77'><div>{LONG}</div><div>two</div></div></div>")) == f"{text} two"
    assert P.extract("plain &eacute; text <i>only</i>") == "plain é text only"
    assert [P.extract(x) for x in (None, "", "<p></p>", "<script>x", "<!-- x")] == [""] * 5
    assert P.extract("<div>" * 3000 + "deep") == "deep"


def test_articles_are_kept_whole():
    text = " ".join(LONG.split())
    body = (f"<article><header><h1>Head</h1><p class='byline'>By A. Writer</p></header><div class='lead'><p>Short lead.</p></div><p title=don't>{LONG}</p>"
            f"<div class='related-work'><p>Earlier mills.</p></div><p class='market-share'>A third.</p><h2 id='login'>Logging in</h2><p data-x='a>b'>Isn't it?</p>"
            f"<script>if (a<b) document.write('</p>');</script><div class='share-buttons'>Share</div><div class='related-posts'><p>{LONG}</p></div></article>")
    assert P.extract(page(body)) == f"Head Short lead. {text} Earlier mills. A third. Logging in Isn't it?"


def test_unclosed_tags_take_linear_time():
    for part in ("<b '", "<a x=\"", "<!", "<div ", "<b x='"):
        start = time.process_time()
        P.extract("<p>before</p>" + part * (1_000_000 // len(part)))
        assert time.process_time() - start < 10


def test_long_class_lists_keep_containers_apart():
    utilities = " ".join(f"u-{a}{b}" for a in "abcdefghijklmnop" for b in "qrstuvwxyz")
    html = page(f"<div class='{utilities}'><div class='{utilities}'><div class='story'><p>{LONG * 4}</p></div><div class='box'><p>Teaser <a href='/x'>More</a></p></div></div></div>")
    assert P.extract(html) == " ".join((LONG * 4).split())


def test_wrappers_of_the_page_are_not_furniture():
    text = " ".join(LONG.split())
    side = f"<div class='sidebar'>About us</div><div class='comments'><article class='comment-body'><p>{LONG * 3}</p></article></div>"
    for start, end in (("<form id='aspnetForm'>", "</form>"), ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='ads-enabled'>", "</div>")):
        assert P.extract(page(f"{start}<main><p>{LONG}</p></main>{side}{end}")) == text
        assert P.extract(page(f"{start}<article><p>{LONG * 2}</p></article>{side}{end}")) == f"{text} {text}"
    for start in ("<form id='aspnetForm'>", "<div class='content-sidebar-wrap'>"):
        assert P.extract(page(f"{start}<div class='post'><p>{LONG}</p></div>{side}")) == text
    assert P.extract(page(f"<div class='post'><p>{LONG}</p></div>{side}")) == text


def test_text_in_several_containers_is_kept_whole(spark):
    text = " ".join(LONG.split())
    box = "<div class='box'><p>Teaser <a href='/x'>More</a></p></div>"
    split = page(f"<div class='post'><div class='lead'><p>{LONG}</p></div><div class='text'><p>{LONG * 2}</p></div></div>{box}")
    headed = page(f"<div class='top'><h1>Head</h1><div class='body'><p>{LONG * 3}</p></div></div>{box}")
    other = page(f"<div class='post'><div class='lead'><p>Hi</p></div></div><div class='story'><p>{LONG * 2}</p></div>")
    want = [f"{text} {text} {text}", f"Head {text} {text} {text}", f"{text} {text}"]
    assert [P.extract(x) for x in (split, headed, other)] == want
    rows = [(i, "https://a.org/", split) for i in range(3)] + [(3, "https://b.org/", headed), (4, "https://a.org/", other)]
    got = {r["page_id"]: r["text"] for r in P.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: want[0], 1: want[0], 2: want[0], 3: want[1], 4: want[2]}


def test_host_votes_decide(spark):
    body = lambda n, side: f"<div class='text a{n}'><p>{'word ' * n}</p></div><div class='box'><p>{'other ' * side}</p></div>"
    rows = [(i, f"https://Site.org/{i}?q=1", page(body(60, 5))) for i in range(6)] + [(6, "https://site.org/6", page(body(5, 40)))]
    rows += [(7, "https://else.org/", page(body(5, 40))), (8, None, None), (8, None, "alone"), (9, "https://site.org/9", "<p>no such path</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "'x' AS path")
    got = sorted((r["page_id"], r["text"]) for r in P.main_texts(pages).collect())
    words = lambda w, n: " ".join([w] * n)
    assert got == [*((i, words("word", 60)) for i in range(6)), (6, words("word", 5)), (7, words("other", 40)), (8, ""), (8, "alone"), (9, "no such path")]
    assert P.main_texts(pages.limit(0)).count() == 0
