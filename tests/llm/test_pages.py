"""Main text of made-up pages with everything that does not belong to the article."""

from __future__ import annotations

from quire.llm import page_text, wrappers

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<!-- <p>hidden</p> --><article class="post"><h1>Head &amp; tail</h1><p><b>One  <i>two</i>&nbsp;three.<br><p>Four
five &lt;six&gt;</p><form><p>Sign up</p></form><div class="ad">Buy</div><section id="comments"><p>First!</p></section>
</article><aside>Side</aside><footer>Foot</footer>"""
TEXT = "Head & tail\n\nOne two three.\n\nFour five <six>"


def test_article_without_its_surroundings(spark):
    bare = "<body><div>Fixed line</div><p>Own text {}</p><p>More {}</p></body>"
    rows = [(1, "http://a.example/1", PAGE), (1, "http://a.example/1", PAGE), (2, "http://a.example/2", None),
            (3, None, "plain < text"), (4, "no address", ""), (5, "http://a.example/5", "<article><p>a 1 > 0 & b</article>")]
    rows += [(10 + i, f"HTTPS://B.example/{i}", bare.format(i, i)) for i in range(6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, tokens string")
    found = page_text.extract_text(table, page_text.host_wrappers(table)).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[1] == TEXT and texts[2] == "" and texts[4] == ""
    assert texts[3] == "plain < text" and texts[5] == "a 1 > 0 & b"
    assert texts[12] == "Own text 2\n\nMore 2"  # the line that all pages share is template text
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert page_text.extract_text(table.limit(0), page_text.host_wrappers(table.limit(0))).count() == 0


def test_wrappers_find_repeats_and_optional_parts():
    def items(page):
        tokens, texts = wrappers.read_page(page)
        return wrappers.page_items(tokens, [hash(t.text) for t in texts])

    short = items("<ul><li>a</li></ul><p>same</p>")
    long = items("<ul><li>a</li><li>b</li><li>c</li></ul><h2>new</h2><p>same</p>")
    merged = wrappers.aligned(short, long)
    assert [i.token for i in merged] == ["ul", "li", "#", "/li", "/ul", "h2", "#", "/h2", "p", "#", "/p"]
    assert [i.repeated for i in merged[1:4]] == [True] * 3
    assert [i.optional for i in merged] == [False] * 5 + [True] * 3 + [False] * 3
    assert merged[9].fixed and not merged[2].fixed


def test_template_text_inside_the_article_is_left_out(spark):
    page = ("<article><h1>Head {0}</h1><p>Share this story</p><p>First {0}</p><p>Second {0}</p>{1}"
            "<div>All rights reserved</div></article>")
    rows = [(i, f"http://c.example/{i}", page.format(i, "<h2>Only here</h2>" if i == 3 else "")) for i in range(8)]
    rows += [(20 + i, f"http://copies.example/{i}", page.format(0, "")) for i in range(8)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.extract_text(table, page_text.host_wrappers(table)).collect()}
    assert texts[2] == "Head 2\n\nFirst 2\n\nSecond 2"
    assert texts[3] == "Head 3\n\nFirst 3\n\nSecond 3\n\nOnly here"
    assert "First 0" in texts[20] and "Head 0" in texts[20]  # copies of one page have no template to tell


def texts_of(spark, rows: list[tuple]) -> dict[int, str]:
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in page_text.extract_text(table, page_text.host_wrappers(table)).collect()}


def test_class_names_never_hide_an_article(spark):
    around = '<div class="site-nav">Menu</div>{}<div class="comment-list"><p>First!</p></div><div id="ads">Buy</div>'
    articles = [
        '<main class="has-sidebar"><h1>Head {0}</h1><p>Body {0}</p></main>',
        '<article class="post share-enabled"><div class="post-header"><h1>Head {0}</h1></div><p>Body {0}</p></article>',
        '<div class="search-results widget"><main><h1>Head {0}</h1><p>Body {0}</p></main></div>',
        '<article class="comment"><h1>Head {0}</h1><p>Body {0}</p></article>',
        '<div class="search-results"><h1>Head {0}</h1><p>Body {0}</p></div>']
    rows = [(10 * i + n, f"http://{i}.example/{n}", around.format(part.format(n)))
            for i, part in enumerate(articles) for n in range(3)]
    assert texts_of(spark, rows) == {i: f"Head {i % 10}\n\nBody {i % 10}" for i, _, _ in rows}


def test_shared_headings_stay_however_many_pages_share_them(spark):
    page = ("<article><h1>Head {0}</h1><h2><b>Summary</b></h2><p>Short {0}</p><p>Follow us</p><h2>References</h2>"
            "<p>Longer source {0}</p></article>")
    rows = [(100 * n + i, f"http://{n}.example/{i}", page.format(i)) for n in (2, 4, 5, 9) for i in range(n)]
    assert texts_of(spark, rows) == {
        i: f"Head {i % 100}\n\nSummary\n\nShort {i % 100}\n\nReferences\n\nLonger source {i % 100}" for i, _, _ in rows}


def test_copies_with_a_small_change_keep_their_text(spark):
    page = "<article><p>One long paragraph that both pages share</p><p>Shared too</p><p>{}</p></article>"
    found = texts_of(spark, [(i, f"http://a.example/{i}", page.format(i)) for i in range(2)])
    assert found[1] == "One long paragraph that both pages share\n\nShared too\n\n1"
