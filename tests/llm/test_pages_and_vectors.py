"""Page text, URL rules and nearest vectors on small rows made up for the tests."""

import numpy as np
import pytest

from headwater.llm import html_text, nearest_vectors, url_rules

PAGE = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use cookies on this site for our readers.</div>
<main><article><header><h1>Title &amp; more</h1></header><p>First   para <b>bold</b> text.<br>next<p>Second
<a href=q>link</a> one.<div class="ad">Buy this great product today</div><aside>Related</aside><form>Sign up</form>
<p>Third.</article><section id="comments"><p>Nice article, I liked it very much.</section></main><footer>(c) us</footer>"""
LINE = "A line of the article that is long enough to count as main text."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (PAGE, "Title & more\nFirst para bold text. next\nSecond link one.\nThird."),
        (None, ""),
        ("", ""),
        ("<article><p>a < b &lt; c<!-- x", "a < b < c"),
        ("<article><p>" + "word " * 100_000, ("word " * 100_000).strip()),
        ("<head><title>t</title><body><article><p>" + LINE, LINE),
        ("<head><title>t</title><meta name=a><style>b</style><p>" + LINE, LINE),
        ("<head><title>t</title> <b>A</b>" + LINE[1:], LINE),
        ("<head><title>t</title>\n" + LINE, LINE),
        ("<div class='content has-sidebar'><article><p>" + LINE, LINE),
        ("<div class=no-sidebar><p>" + LINE + "<p>" + LINE, LINE + "\n" + LINE),
        ("<div id=page class='sidebar-right share'><div><main><p>" + LINE, LINE),
        ("<div class=comments-open><main><p>" + LINE, LINE),
        ("<div class=comments><article><p>" + LINE, ""),
        ("<aside><article><p>" + LINE, ""),
        ("<div role=complementary><article><p>" + LINE, ""),
        ("<article><p>" + LINE + "<div class=related><article><p>" + LINE, LINE),
        ("<article><select>" + "<option>Land" * 200 + "</select><p>" + LINE, LINE),
        ("<main><aside><table>" + "<tr><td>1" * 200 + "</aside><article><p>" + LINE, LINE),
        ("<div class=ad-free><p>" + LINE + "<p>" + LINE, LINE + "\n" + LINE),
        ("<article><div class=widget-content><p>" + LINE + "</div><div class=ad>" + LINE, LINE),
        ("<div class='post sharing-enabled'><p>" + LINE + "<div class=ad-slot>Buy this great thing</div>", LINE),
        ("<div class=story>" + f"<p>{LINE}</p>" * 4 + "<div class=my-ad-7>" + LINE, "\n".join([LINE] * 4)),
        ("<article><h2 id=related-work>Related work</h2><p>" + LINE, "Related work\n" + LINE),
        ("<article><section id=search-for-water><p>" + LINE + "</section><section id=comments>" + LINE, LINE),
        ("<table><tr><td class=sidebar>Menu<td class=content>" + LINE, LINE),
        ("<table><tr class=sidebar><td>Menu<tr><td>" + LINE, LINE),
        ("<article><p title=O'Brien>" + LINE + "<p title='a>b'>" + LINE, LINE + "\n" + LINE),
        ("<article><p hidden>Secret<p style='color:red; display: none'>More<p>" + LINE, LINE),
        ("<article><p>" + LINE + "<p>Stay <span hidden><span>not</span> here</span>tuned.", LINE + "\nStay tuned."),
        ("<article><p>" + LINE + "<span class=ad>Buy this</span>", LINE),
        ("<nav><a>Home</a></nav><article><h1>How rivers run</h1><p>" + LINE, "How rivers run\n" + LINE),
        ("<article><pre>x = 1 <span class=hljs-comment># one</span></pre>", "x = 1 # one"),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page, html_text.fit_tree()) == text


def test_pages_as_a_table(spark):
    rows = [(1, "u", "<article><p>é𝄞", 5), (1, "u", "<article><p>é𝄞", 5), (None, None, None, 6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((tuple(r) for r in html_text.extract_text(pages).collect()), key=str)
    assert got == [(1, "u", "é𝄞", 2), (1, "u", "é𝄞", 2), (None, None, "", 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_longest_rule_decides(spark):
    urls = {
        "http://a.Example.net/en/x?y": ("example.net/en/", "allow"),
        "http://a.example.net/de/": ("net/", "block"),
        "http://example.net": (None, "allow"),
        "https://x.example.com/de/1#z": ("example.com/de/", "block"),
        "http://notexample.com/de/": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    rows = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, host int")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(rows).collect()}
    assert got == dict(enumerate(urls.values()))


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "TILE_ROWS", 64)
    values = np.random.default_rng(3).normal(size=(400, 8)).astype(np.float32)
    values[50:200] = values[50]
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(500, None), (520, [0.0] * 8), (540, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    want = set()
    for query in range(0, 400, 20):
        score = (values.astype(float) * values[query].astype(float)).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(400), -score)) if k != query][:20]
        want |= {(query, rank, int(k)) for rank, k in enumerate(order, 1)}
    got = nearest_vectors.search_every_twentieth(vectors).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == want
    assert nearest_vectors.search_every_twentieth(vectors.limit(0)).count() == 0


def test_repeated_keys_take_one_place_each(spark):
    values = np.random.default_rng(4).normal(size=(90, 8)).round(3)
    rows = [(k % 60, v.tolist()) for k, v in enumerate(values)] + [(k, [1.0 + k, 2.0]) for k in range(0, 50)]
    best = {}
    for query, a in rows:
        for other, b in rows:
            if query % 20 == 0 and query != other and len(a) == len(b):
                score = float((np.array(a) * np.array(b)).sum())
                best[query, other] = max(score, best.get((query, other), score))
    want = set()
    for query in (0, 20, 40):
        order = sorted((-score, other) for (own, other), score in best.items() if own == query)[:20]
        want |= {(query, rank, other) for rank, (_, other) in enumerate(order, 1)}
    vectors = spark.createDataFrame(rows * 4, "vec_id long, embedding array<double>")
    got = nearest_vectors.search_every_twentieth(vectors).collect()
    assert len(got) == 60 and {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == want
