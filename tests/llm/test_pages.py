import re
import time
from html import unescape

from ledgerlake.llm.pages import extract_main_text, page_blocks


def lines(html):
    return [b["text"] for b in page_blocks(html)[0]]


def test_blocks_of_an_article():
    html = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li>Menu<li>More</ul></nav><!-- <p>gone</p> --><div class="ad top">Buy</div>
    <article><header><h1>A &lt;b&gt;  title</h1></header><p><b>One<br>two.<p>Three <i>f</i>our &am; 5 < 6 &copy
    <ul><li>a<li>b</ul><aside>Note</aside><form>Name <input></form><section id='comments'><p>First!</section><p>End</article>
    <footer>&copy; me</footer></body></html>"""
    assert lines(html) == ["A <b> title", "One two.", "Three four &am; 5 < 6 ©", "a", "b", "End"]
    assert lines(None) == lines("") == lines("<script>x") == []
    assert lines("plain &nbsp; text <p") == ["plain text"]
    assert lines("<p title='a>b'>x</p></div></p>y") == ["x", "y"]


def test_wrappers_around_the_article_stay():
    article = "<article><h1>Title</h1><p>The whole story.</p><div class='share-buttons'>Share</div></article>"
    for wrapper in ('div class="content has-sidebar"', 'div class="post no-comments"', 'div class="sidebar"', 'form id="form"', "div id=menu"):
        for inner in (article, f"<main><div class=widget>{article}</div></main>"):
            page = f"<body><nav>Menu</nav><{wrapper}>{inner}<aside><article>Other news, longer than the story</article></aside></{wrapper.split()[0]}></body>"
            assert lines(page) == ["Title", "The whole story."], page
    assert lines("<div class=sidebar><main><p>Text</p></main></div><div class='site-footer'>Us</div>") == ["Text"]
    assert lines("<div class='with-banner'><p>Text</p></div><div class='comment-list'>First!</div>") == ["Text"]
    assert lines("<main><p>A long text of the page</p></main><div class=related><article>Teaser</article></div>") == ["A long text of the page"]
    assert lines("<article>Post</article><div id=comments><article>A comment longer than the post</article></div>") == ["Post"]


def test_recurring_subtrees_go_outside_articles(spark):
    site = lambda i: f"<body><div><p>Our site</p><span>since 1999</span></div><div><p>Story {i} &eacute;</p><p>Same end</p></div></body>"
    rows = [(i, f"http://a.org/{i}", site(i), "x") for i in range(8)] + [(20 + i, f"http://b.org/{i}", site(1), "x") for i in range(8)]
    rows += [(40 + i, f"http://c.org/{i}", f"<article><p>Shared</p></article><p>{i}</p>", "x") for i in range(8)] + [(50, None, None, None), (50, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(spark, pages)
    assert found.columns == ["page_id", "url", "text"]
    got = [(r.page_id, r.text) for r in found.collect()]
    assert len(got) == len(rows)
    for i, text in got:
        if i < 8:
            assert text == f"Story {i} é\nSame end"
        elif i < 40:
            assert text == "Our site\nsince 1999\nStory 1 é\nSame end"
        else:
            assert text == ("Shared" if i < 50 else "")
    assert extract_main_text(spark, pages.limit(0)).count() == 0


def test_a_section_template_goes_on_a_large_host(spark):
    section = "<div><p>Sports desk</p></div>"
    rows = [(i, f"http://a.org/{i}", f"<body>{section if i < 6 else ''}<p>Story {i}</p></body>") for i in range(200)]
    found = extract_main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Story {i}" for i in range(200)}


def test_recurring_cells_and_sentences_stay(spark):
    def page(i):
        rows = "".join(f"<tr><td>Team {t}</td><td>{(i >> t) & 1}</td></tr>" for t in range(6))
        menu = "<div class=top><ul><li>News</li><li>Sport</li></ul></div>"
        return f"<body><div>{menu}<div><p>Match {i}</p><table>{rows}</table><p>Result: draw.</p></div></div></body>"

    rows = [(i, f"http://a.org/{i}", page(i), i, i) for i in range(60)]
    found = extract_main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string, host long, blocks long"))
    assert found.columns == ["page_id", "url", "host", "blocks", "text"]
    for r in found.collect():
        cells = [x for t in range(6) for x in (f"Team {t}", str((r.page_id >> t) & 1))]
        assert r.text.split("\n") == [f"Match {r.page_id}", *cells, "Result: draw."] and r.host == r.blocks == r.page_id


def test_a_long_page_of_unclosed_tags_takes_seconds():
    start = time.time()
    blocks, subtrees, _ = page_blocks("<div><p>text </span></section>" * 35_000)
    assert len(blocks) == 35_000 and len(subtrees) == 35_000
    assert time.time() - start < 20


def test_stored_pages_give_their_whole_article(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    got = {r.page_id: r.text for r in extract_main_text(spark, pages).collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|$)", r.html, re.S)[1]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article))
        assert got[r.page_id] == "\n".join(filter(None, blocks))
