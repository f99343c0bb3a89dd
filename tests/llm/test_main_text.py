"""Main text extraction from invented pages whose article is known."""

from __future__ import annotations

import time

from stockflow.llm import main_text


def test_named_clutter_markup_and_references():
    html = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a="</p><p>no";</script></head>
    <body class="menu-open"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy</div><article><header><h1>A &amp; B</h1></header><p><b>One&nbsp; two<br>three<p>caf&eacute; <i>x</i>y
    <div class="cookie-notice">Accept</div><ul><li>i1<li>i2</ul><form>Name <input name="a>b"></form><p title='a>b'>last</p>
    <section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; me</footer>"""
    assert main_text.page_text(html, set()) == "A & B\nOne two three\ncafé xy\ni1\ni2\nlast"


def test_clutter_words_in_names_of_articles():
    body = "<p>The first paragraph of an article.</p><p>And a second one.</p>"
    want = "The first paragraph of an article.\nAnd a second one."
    for name in ("content has-sidebar", "article-body no-ads", "elementor-widget-text-editor", "widget"):
        assert main_text.page_text(f'<div class="main-menu">Home</div><div class="{name}">{body}</div><div id=comments>First!</div>', set()) == want
        assert main_text.page_text(f'<article><div class="{name}">{body}</div><b>x<span class=ad>Buy</b></article>', set()) == want + "\nx"


def test_page_without_article():
    assert main_text.page_text("plain <b>te</b>xt &lt;x&gt;<div>more 1 < 2</div>", set()) == "plain text <x>\nmore 1 < 2"
    assert main_text.page_text("", set()) == ""


def test_short_article_beside_the_text():
    long = "<div><p>" + "a long text outside " * 20 + "</p></div>"
    assert main_text.page_text(f"{long}<article>Read this too</article>", set()) == ("a long text outside " * 20).strip() + "\nRead this too"


def test_only_block_elements_end_a_line():
    assert main_text.page_text("<p>Area <svg><g></g></svg> chart <button>Copy</button>and <span class=ad>Buy</span>more</p>", set()) == "Area chart and more"


def test_quotes_delimit_values_only_after_an_equals_sign():
    assert main_text.page_text("<p class=x'>Hello it's fine</p><p title = \"a>b\" '>and this</p>", set()) == "Hello it's fine\nand this"


def test_malformed_pages_take_linear_time():
    start = time.monotonic()
    for part in ("<a ", "<a>", "<div>", "<b><p>", "<!-- ", "<p title='", "<li class=ad>x", "<", "<a><div></div>", "<td>x<table>"):
        main_text.page_text(part * (1_000_000 // len(part)), set())
    assert time.monotonic() - start < 100


def test_result_depends_on_the_pages_of_the_site(spark):
    # Nothing names the repeated parts: only the other pages show that they belong to the site.
    page = "<div class=a1><p>Slogan of the house</p></div><div class=b2><p>{0} text</p><p>{0} end</p></div><div class=c3><p>Write to us</p></div>"
    rows = [(i, "http://small.example/", page.format(i)) for i in range(6)] + [(i, "http://two.example/", page.format(i)) for i in (6, 7)]
    got = {r.key: r.text for r in main_text.extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [f"{i} text\n{i} end" for i in range(6)]
    assert [got[i] for i in (6, 7)] == [f"Slogan of the house\n{i} text\n{i} end\nWrite to us" for i in (6, 7)]


def test_site_branches_are_cut_where_pages_agree(spark):
    def page(i, own):
        return f"<body><div class=top>Welcome to our site</div><div class=body><p>{own}</p><p>second {own}</p></div><div class=low>Call us</div></body>"

    rows = [(i, f"http://a.example/{i}", page(i, f"text number {i}"), "x") for i in range(30)]
    rows += [(99, "http://b.example/", page(0, "alone"), "x"), (100, None, None, "x"), (0, rows[0][1], rows[0][2], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = sorted((r.key, r.text) for r in main_text.extract(spark, pages).collect())
    want = [(i, f"text number {i}\nsecond text number {i}") for i in [0, *range(30)]]
    assert got == [*want, (99, "Welcome to our site\nalone\nsecond alone\nCall us"), (100, "")]
    assert main_text.extract(spark, pages.limit(0)).count() == 0


def test_copies_of_a_page_do_not_empty_a_host(spark):
    page = "<body><div class=top>Welcome to our site</div><div class=text><p>{0}</p><p>second {0}</p></div></body>"
    rows = [(i, "http://copies.example/", page.format("the same text")) for i in range(300)]
    rows += [(i, "http://mixed.example/", page.format("copy" if i < 600 else f"text number {i}")) for i in range(300, 630)]
    got = {r.key: r.text for r in main_text.extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(300)} == {"Welcome to our site\nthe same text\nsecond the same text"}
    assert {got[i] for i in range(300, 600)} == {"copy\nsecond copy"}
    assert all(got[i] == f"text number {i}\nsecond text number {i}" for i in range(600, 630))


def test_branch_with_nearly_all_text_stays():
    html = "<body><p>" + "word " * 50 + "</p></body>"
    everything = {path for _, paths, _ in main_text.blocks(html)[0] for path in paths}
    assert main_text.page_text(html, everything) == " ".join(["word"] * 50)
