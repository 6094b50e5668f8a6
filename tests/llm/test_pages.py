"""Page texts and web archives on small pages that the tests build."""

import gzip
import hashlib

import pytest

from rillet.llm import html_text, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home-page">
<header><a href="/">Site</a></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><script>var t = "</p>";</script><p>One<b> two</b>
  three&nbsp;&copy;<br>four<p>Open <i>end<p>5 &lt; 6</p><div class="adBox">Buy</div><ul><li>x<li>y</ul>
<form><input>Mail<button>Send</button></form><section id="comments"><p>First!</p></section></article>
<aside>Side</aside><footer>Foot</footer></body></html>"""


def text_of(html: str) -> str:
    return "\n\n".join(html_text.blocks(html_text.page_tree(html)))


def test_article_without_furniture():
    assert text_of(PAGE) == "Head & line\n\nOne two three © four\n\nOpen end\n\n5 < 6\n\nx\n\ny"


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &eacute; text", "plain é text"), ("<p>cut <b>off", "cut off"), ("<p>a</p><p></p><p> </p>b", "a\n\nb"),
    ("<main><p>m</p></main><p>out</p>", "m"), ("<article>short</article><article>longer one</article>", "longer one"),
    ("<p>a<!-- no --><noscript>n</noscript>b</p></div></p>c", "ab\n\nc"), ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n\n2\n\n3"),
    ("<nav>only menu</nav>", ""), ("<div>" * 3000 + "deep", "deep")])
def test_odd_markup(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize("html, text", [
    ("<article><p class='notice'>a</p><div class='share-price'>b</div><section id='social-history'>c</section>"
     "<p class='ad-hoc'>d</p><div class='site-footer'>no</div></article>", "a\n\nb\n\nc\n\nd"),
    ("<header><h1>Site</h1></header><div class='header'>Site</div><p>a</p>", "a"),
    ("<article><header><h1>Title</h1></header><p>a</p></article>", "Title\n\na"),
    ("<div class='layout with-sidebar'><article><p>a</p></article></div>", "a")])
def test_only_furniture_is_named_so(html, text):
    assert text_of(html) == text


def test_deep_pages_take_linear_time():
    deep = "<article>" + "<div>" * 50_000 + "deep" + "</section></b>" * 50_000
    assert text_of(deep) == "deep"
    assert len(html_text.subtree_hashes(html_text.page_tree(deep))) == 50_000


def test_what_recurs_in_articles_stays(spark):
    """Recipes share ingredients and whole tables, and a line of the site in a bare container."""
    recipe = ("<article><h1>Dish {0}</h1><ul><li>Salt</li><li>Spice {0}</li></ul><div><table><tr><td>Vegan<td>Yes</table></div>"
              "<div>Cook with us</div></article>")
    pages = spark.createDataFrame([(i, f"http://cook.org/{i}", recipe.format(i)) for i in range(12)],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.main_texts(pages).collect()} == {
        i: f"Dish {i}\n\nSalt\n\nSpice {i}\n\nVegan\n\nYes" for i in range(12)}


def test_a_larger_site_loses_no_more(spark):
    """A container on 12 of 100 pages is no template, though it recurs as often as on a small site."""
    pages = spark.createDataFrame([(i, f"http://big.org/{i}", f"<div><p>text {i}</p></div>" + "<div>Sold out</div>" * (i < 12))
                                   for i in range(100)], "page_id long, url string, html string")
    assert sum("Sold out" in r.text for r in html_text.main_texts(pages).collect()) == 12


def test_site_template_goes_and_copied_articles_stay(spark):
    page = lambda i, body: (i, f"https://www.Example.org/{i}", f"<body><div>Welcome to our shop</div><div><p>{body}</p></div>"
                                                               "<div><span>All prices in euros</span></div></body>", "x")
    own = [page(i, f"text number {i}") for i in range(12)]
    copies = [(100 + i, f"https://copy.org/{i}", "<article><p>The same story.</p><p>Twice told.</p></article>", "x") for i in range(30)]
    other = [(200, "http://other.org/", "<div>Welcome to our shop</div>", "x"), (None, None, None, "x"), (5, "https://[bad", "<p>b", "x")]
    pages = spark.createDataFrame(own + copies + other, "page_id long, url string, html string, text string")
    found = sorted((str(r.url), r.text) for r in html_text.main_texts(pages, least_articles=10).collect())
    wanted = [(r[1], f"text number {r[0]}") for r in own] + [(r[1], "The same story.\n\nTwice told.") for r in copies]
    wanted += [("http://other.org/", "Welcome to our shop"), ("None", ""), ("https://[bad", "b")]
    assert found == sorted(wanted)
    assert html_text.main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("url, key", [
    ("https://www.Example.com/a?b=1#c", "com,example,www)/a?b=1"), ("http://me@x.org", "org,x)/"), ("", ")/"), (None, ")/")])
def test_keys_sort_pages_by_site(url, key):
    assert warc.url_key(url) == key


def test_archives_hold_each_payload_once(spark, tmp_path):
    long, short = "é" * 600, "same"
    rows = [(1, "http://a.org/1", long, 0), (9, "http://b.org/9", long, 0), (5, "http://a.org/5", long, 0), (2, "http://a.org/2", short, 0),
            (3, "http://a.org/3", short, 0), (4, None, None, 0), (None, "http://a.org/x", long, 0), (6, "http://a.org/6\r\nX: y", "\r\n\r\nWARC/1.1", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    path = str(tmp_path / "store")
    warc.write_archives(pages, path, archive_bytes=600)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        payload, r = (html or "").encode(), found[page_id]
        revisit = page_id in (1, 5)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert bytes(r.payload) == (b"" if revisit else payload)


def test_look_up_reads_single_records(spark, tmp_path):
    rows = [(i, f"https://h{i % 7}.org/{i}", f"<p>{i}</p>") for i in range(200)] + [(500, "https://h1.org/8", "again")]
    path = str(tmp_path / "store")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, archive_bytes=3000)
    found = warc.look_up(spark, path, ["https://h1.org/8", "http://h3.org/10#top", "https://h3.org/nothing"])
    assert sorted((r.page_id, bytes(r.payload)) for r in found.collect()) == [(8, b"<p>8</p>"), (10, b"<p>10</p>"), (500, b"again")]
    assert warc.look_up(spark, path, []).count() == 0
    block = spark.read.parquet(path).first()
    whole = gzip.decompress(warc.export_archive(spark, path, block.block))
    assert whole.count(b"WARC/1.1\r\n") == block.n_records


def test_archives_of_no_pages(spark, tmp_path):
    path = str(tmp_path / "store")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


@pytest.mark.parametrize("page, text", [
    ('<div class="layout with-sidebar"><div class="sidebar">Links</div><article><p>The story.</p></article></div>', "The story."),
    ('<p>Site</p><div id="has-nav"><main><p>The story.</p></main></div>', "The story."),
    ('<form action="/"><input><div class="navbar-page"><article><p>The story.</p></article></div></form>', "The story."),
    ('<main><p>The story.</p><div class="related-posts"><article>More</article></div></main>', "The story."),
    ('<article>Story</article><div class="comments"><article>A much longer comment</article></div>', "Story"),
    ('<p>The story.</p><div class="with-sidebar">Links and more links</div>', "The story.")])
def test_an_article_is_found_in_wrappers_named_like_furniture(page, text):
    assert "\n\n".join(html_text.blocks(html_text.page_tree(page))) == text
