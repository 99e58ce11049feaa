import itertools
import random
import time

from fleetrisk.llm import main_text as H
from fleetrisk.llm.min_cut import source_side

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies to make this page better for you and for everyone else.</div>
<article><h2>Rain &amp; wind</h2><p>The <b>first</b> paragraph   goes\n on &lt;here&gt;, with
a<br>break.<p>Short.</p><script>var x = "<p>no</p>";</script><ul><li>One thing to take along on the way<li>Two</ul>
<div id="comments"><p>I liked this article very much, thanks for all these many words about rain.</p></div></article>
<form><label>Mail</label><input name="m"></form><footer>&copy; Someone</footer></body></html>"""


def test_page():
    assert H.main_text(PAGE) == "Rain & wind\nThe first paragraph goes on <here>, with a break.\nShort.\nOne thing to take along on the way\nTwo"


def test_page_without_semantic_elements():
    text = "This long paragraph belongs to the article and has many words, as articles do."
    html = f"<body><div><a href=x>Home</a> <a href=y>About</a></div><div><p>{text}<p>Short one.<p>{text}</div><div class='sidebar'><p>{text}</div>"
    assert H.main_text(html) == f"{text}\nShort one.\n{text}"


def test_marks_on_wrappers_of_the_page():
    text = "This long paragraph belongs to the article and has many words, as articles do."
    rest = "<p>We use cookies to make this page better for you and for everyone else.</p>"
    around = f"<nav><a href=x>Home</a></nav><div class='cookie-notice'>{rest}</div>%s<footer><p>Someone holds all rights to these many words and to all the others.</footer>"
    article = f"<p>{text}<p>Short one.<p>{text}"
    comments = f"<div id='comments'><p>{text} I liked it.</div>"
    wanted = f"{text}\nShort one.\n{text}"
    for inner in (
        f"<article class='post comments-open'>{article}{comments}</article>",
        f"<main class='menu-open'>{article}</main>{comments}",
        f"<div class='has-sidebar'><article>{article}</article>{comments}</div>",
        f"<div class='has-sidebar'><div class='social share'><div>{article}</div>{comments}</div></div>",
        f"<header><article>{article}</article></header>",
    ):
        page = around % inner
        for html in (f"<body>{page}", f"<html class='no-ads'><body class='has-sidebar'>{page}", f"<body><form action='x'>{page}</form>"):
            assert H.main_text(html) == wanted, html


def test_short_pages_keep_their_text():
    footer = "<div class='footer'><p>All rights reserved.</p></div>"
    menu = "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul>"
    for story in ("<div class='story'><p>Short news.</p><p>It rained.</p></div>", "<p>Short news.<p>It rained."):
        assert H.main_text(f"<body>{menu}{story}{footer}") == "Short news.\nIt rained."
    assert H.main_text(f"<body>{menu}{footer}") == ""


def test_declarations_are_comments():
    text = "This long paragraph belongs to the article and has many words, as articles do."
    for odd in ("<![foo[ x ]]>", "<![ x ]>", "<![if IE]>", "<![CDATA[x]]>", "<!x>", "<?php x ?>", "<![endif]-->"):
        assert H.main_text(f"<p>{text}{odd}</p>").startswith(text), odd
    pick = random.Random(3)
    parts = ["<", ">", "![", "]]>", "--", "<!", "<p", "</", "a", " ", "=", '"', "'", "&", "#", ";", "x", "/", "?", "<script>", "<td>", "</p>", "<form>", "<a>"]
    for _ in range(3000):
        H.main_text("".join(pick.choices(parts, k=pick.randrange(1, 30))))


def test_time_grows_with_the_page():
    def seconds(html):
        start = time.perf_counter()
        H.main_text(html)
        return time.perf_counter() - start

    for part in ("<div>a ", "<b>a ", "<p><i>", "<a>b", "<li><ul>x", "</b><div>", "<form>x"):
        assert seconds(part * 40_000) < 12 * seconds(part * 10_000) + 1, part


def test_minimum_cut_against_all_divisions():
    pick = random.Random(5)
    for _ in range(300):
        n = pick.randrange(1, 8)
        preference = [pick.randrange(-6, 7) for _ in range(n)]
        links = {(a, b): pick.randrange(0, 5) for a, b in itertools.combinations(range(n), 2) if pick.random() < 0.6}

        def cost(side, preference=preference, links=links):
            own = sum(abs(p) for p, s in zip(preference, side, strict=True) if (p > 0) != s and p)
            return own + sum(c for (a, b), c in links.items() if side[a] != side[b])

        assert cost(source_side(preference, links)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_odd_rows(spark):
    odd = [None, "", "no markup at all, but a sentence with a number of words in it.", "<", "<p", "<article><p>cut &am", "</p></div><b>", "<article>" + "<p>word word word word. " * 20000, "<div>" * 3000 + "<article>deep"]
    rows = [(k, "u", h, "x") for k, h in enumerate(odd)] + [(0, None, PAGE, "x"), (None, "u", PAGE, "x"), (0, None, PAGE, "x")]
    found = H.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    by_id = {r.page_id: r for r in found.where("url = 'u'").collect()}
    assert found.count() == len(rows)
    assert [by_id[k].text for k in (0, 1, 3, 4, 6)] == [""] * 5
    assert (by_id[2].text, by_id[5].text, by_id[8].text) == (odd[2], "cut &am", "deep")
    assert by_id[7].n_chars == 20000 * 21 - 1
    assert H.extract_main_text(found.limit(0).withColumn("html", found.text)).count() == 0
