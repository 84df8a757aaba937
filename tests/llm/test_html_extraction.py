"""Main text of made-up pages."""

import math

import pytest

from shoplens.llm import html_extraction as he

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head>
<body><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- note --><div class="ad">Buy</div>
<article><header><h1>Head&amp;line</h1></header><p>One <b>two</b>\n three&nbsp;&lt;four&gt;<br>five<p>six {0}
<div class="comments">Nice!</div><form>Sign up</form></article><footer>&copy; us</footer></body></html>"""
PLAIN = "<html><body><div class=top>Welcome to our site</div><div class=text><p>Story {0} begins</p><p>and ends {0}</p></div></body></html>"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string")


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://x.example/1", PAGE.format("seven"), "clash"), (2, None, None, None), (3, "x", "", None), (4, "http://x.example/1", "<p>cut o", None)]
    rows += [(5, "http://x.example/2", "a < b &am <", None), (6, "http://x.example/2", "<div " * 50_000, None), (1, "http://x.example/1", PAGE.format("seven"), "clash")]
    got = {r.page_id: r for r in he.extract_main_text(pages(spark, rows)).collect()}
    assert got[1].text == "Head&line One two three <four> five six seven" and got[1].n_chars == len(got[1].text)
    assert (got[2].text, got[3].text, got[4].text, got[5].text, got[6].text) == ("", "", "cut o", "a < b &am", "")
    assert he.extract_main_text(pages(spark, [])).count() == 0


def test_the_style_tree_removes_what_a_site_repeats(spark):
    rows = [(i, f"http://site.example/{i}", PLAIN.format(i), None) for i in range(20)] + [(99, "http://small.example/", PLAIN.format(99), None)]
    got = {r.page_id: r.text for r in he.extract_main_text(pages(spark, rows)).collect()}
    assert got[7] == "Story 7 begins and ends 7"
    assert got[99] == "Welcome to our site Story 99 begins and ends 99"


def test_text_outside_a_small_article_and_odd_quotes(spark):
    main = "<body><main><p>The long text of this page stands here</p></main><article><p>A teaser</p></article></body>"
    quotes = "<p>Hello</p><p title=it's>dear it's fine</p><p>end</p>"
    rows = [(1, "http://a.example/", main, None), (2, "http://b.example/", quotes, None)]
    got = {r.page_id: r.text for r in he.extract_main_text(pages(spark, rows)).collect()}
    assert got == {1: "The long text of this page stands here A teaser", 2: "Hello dear it's fine end"}


def test_template_inside_articles_goes_and_copied_articles_stay(spark):
    page = (
        '<body><article><h1>Head {0}</h1><p>Text {0} of some length</p><p>More {0}</p><div class="hint">Read in our app</div>'
        '<div class="article-comments-list">Nice {0}!</div><div class="cookie-banner-text">We use cookies</div></article></body>'
    )
    rows = [(i, f"http://site.example/{i}", page.format(i), None) for i in range(20)]
    rows += [(100 + i, f"http://copies.example/{i}", page.format("same"), None) for i in range(50)]
    got = {r.page_id: r.text for r in he.extract_main_text(pages(spark, rows)).collect()}
    assert all(got[i] == f"Head {i} Text {i} of some length More {i}" for i in range(20))
    assert all(got[100 + i] == "Head same Text same of some length More same Read in our app" for i in range(50))


def plain_tree(parsed, place_weight):
    """The importance of every node, by loops over the pages."""
    texts = {}
    for site, subject, blocks in parsed:
        for node, text in blocks:
            texts.setdefault((site, node), {}).setdefault(subject, set()).add(text)

    def entropy(values):
        shares = [values.count(v) / len(values) for v in set(values)]
        return -sum(p * math.log(p) for p in shares) / math.log(len(values)) if len(values) > 1 else 1.0

    found = {}
    for (site, node), subjects in texts.items():
        score = max(entropy([t for own in subjects.values() for t in own]), entropy([len(own) for own in subjects.values()]))
        others = len(subjects) - 1
        found[site, node] = (score * others + he.IMPORTANCE[node & 3] * place_weight) / (others + place_weight)
    return found


def test_style_tree_equals_plain_loops(spark):
    parts = ["<p>Same</p>", "<div class=a>Text {0}</div>", "<article><p>Own {0}</p><p>Same</p></article>", "<main><ul><li>x<li>{0}</ul></main>"]
    rows = [(i, f"http://s{i % 3}.example/", "".join(p.format(i // 4) for j, p in enumerate(parts) if i >> j & 1), None) for i in range(40)]
    parsed = he.parse_pages(pages(spark, rows), "html", "page_id", "url")
    wanted = plain_tree([(r.site, r.subject, r.blocks) for r in parsed.collect()], 4.0)
    got = {(r.site, r.node): r.importance for r in he.score_nodes(parsed, 4.0).collect()}
    assert got == pytest.approx(wanted)


def test_only_whole_names_mark_noise():
    page = (
        '<body class="no-sidebar"><article class="post comment-open" id="how-to-share-files"><h2 id="search">Find</h2><p>Text</p>'
        '<div class="share-buttons">Share</div><div class="comment-list">Nice!</div></article><div class="site-footer">Us</div></body>'
    )
    assert [text for _, _, text in he.blocks(page)] == ["Find", "Text"]
