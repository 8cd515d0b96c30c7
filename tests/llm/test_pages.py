"""Article extraction on made-up web pages."""

import itertools
import random

import pytest

from casewise.llm import page_text
from casewise.llm.html_lines import article_lines
from casewise.llm.page_text import extract_articles, shared_lines


def text(html):
    return "\n".join(line.text for line in article_lines(html))


def test_marked_parts_are_left_out_and_blocks_are_lines():
    assert text("""<!doctype html><html><head><title>T</title><style>p{}</style></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav>
        <form><main><article><header class="entry-header"><h1>A &amp;  title</h1></header>
        <p>One<br>two <b>bold<p class="ad">Buy<p>Three&nbsp;&eacute;</p>
        <script>var t = "</p><p>no";</script><!-- hidden --><ul><li>x<li>y</ul>
        <div id="comments"><article>Nice!</article></div></article></main></form>
        <aside>Side</aside><div class="cookie-notice">Accept</div><footer>&copy;</footer>""") \
        == "A & title\nOne two bold\nThree é\nx\ny"


@pytest.mark.parametrize("html", [None, "", "   ", "<p", "<nav>only", "</p></p>", "<br/><hr/>"])
def test_pages_without_text_have_no_lines(html):
    assert article_lines(html) == []


def test_very_deep_and_very_long_pages_are_read():
    assert text("<div><b>" * 30_000 + "x") == "x"
    assert len(text("<p>word</p>" * 100_000)) == 5 * 100_000 - 1


@pytest.mark.parametrize("table_bits", [1 << 28, 5])
def test_shared_lines_are_a_longest_common_subsequence(monkeypatch, table_bits):
    monkeypatch.setattr(page_text, "TABLE_BITS", table_bits)
    rng = random.Random(2)
    for _ in range(400):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in "ab")
        found = shared_lines(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in found)
        longer = itertools.combinations(a, len(found) + 1)
        assert not any(all(x in it for x in c) for c in longer for it in [iter(b)])


def page(*lines):
    return "<body><div>" + "</div><div>".join(lines) + "</div></body>"


def test_lines_shared_with_the_nearest_page_of_the_host_go(spark):
    def story(name):
        return page("Made-up news", f"Story {name}", "Read all", f"More of {name}", "Imprint")

    rows = [(i, f"http://News.example/{c}", story(c)) for i, c in enumerate("abcd")]
    rows += [(7, "http://news.example/copy", story("a")), (7, "http://news.example/copy", story("a")),
             (8, "http://other.example/a", story("a")), (9, None, page("x")), (10, "http://[", page("y")),
             (11, "http://news.example/a", None), (None, "nowhere", "<article><p>z</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = extract_articles(pages).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    for i, c in enumerate("abcd"):
        assert texts[i] == f"Story {c}\nMore of {c}"
    assert texts[7] == texts[0] and texts[8] == "Made-up news\nStory a\nRead all\nMore of a\nImprint"
    assert (texts[9], texts[10], texts[11], texts[None]) == ("x", "y", "", "z")
    assert extract_articles(pages.limit(0)).count() == 0


def test_a_passage_that_articles_share_stays(spark):
    rows = [(i, f"http://a.example/{i}", f"<article><p>Shared licence</p><p>{i}</p></article>")
            for i in range(3)]
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"Shared licence\n{i}" for i in range(3)}
