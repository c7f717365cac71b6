import time
from itertools import product

import numpy as np
import pytest

from pyspark.sql import functions as F

from areastats.llm import main_text, page_layouts
from areastats.llm.page_blocks import leaf_blocks

# Made-up pages.
PAGE = """<!doctype html><html><head><title>T</title><style>p {color: red}</style></head><body>
<nav class="menu"><ul><li><a href="/">Home</a><li><a href="/b">About us</a></ul></nav>
<div class="content"><h1>A &amp; B</h1><p>First   paragraph with <b>bold</b>
words, long enough to be a sentence.<p>Second one&nbsp;here, and it goes on for a while as well.
<script>var x = "<p>no</p>";</script></div>
<div class="comments"><p>Great post, thanks!</p></div><footer>&copy; 2020 Example</footer></body></html>"""


@pytest.fixture(scope="module")
def model():
    return main_text.MainTextModel.train(page_layouts.example_pages())


def test_blocks_of_a_page():
    found = leaf_blocks(PAGE)
    assert [b.text for b in found] == [
        "Home", "About us", "A & B", "First paragraph with bold words, long enough to be a sentence.",
        "Second one here, and it goes on for a while as well.", "Great post, thanks!", "\u00a9 2020 Example"]
    assert [b.linked for b in found][:3] == [1, 1, 0]
    assert found[3].ancestors[-2:] == (("div", "content"), ("p",))


@pytest.mark.parametrize("part", [
    '<svg class="icon" viewBox="0 0 9 9"/>', "<svg/>", '<svg aria-label="a > b" />', "<title-bar></title-bar>",
    "<object-view id=x></object-view>", "<svg><path d='M0 0'/><text>no</text></svg>", "<svg\n><g/>no</svg>", "<script/>no</script>"])
def test_hidden_elements_hide_only_their_own_content(part):
    found = leaf_blocks(f"<p>Before</p>{part}<p>After</p><svg><text>no</text></svg><p>Last</p>")
    assert [b.text for b in found] == ["Before", "After", "Last"]


def test_main_text_of_a_page(model):
    assert model.extract(PAGE) == ("A & B First paragraph with bold words, long enough to be a sentence. "
                                   "Second one here, and it goes on for a while as well.")


# Made-up pages, written by hand: the kept text stands between square brackets.
WRITTEN = [
    """<body class="home has-footer"><header id="top"><a href="/">The Site</a></header>
    <article class="post no-sidebar has-comments"><h1>[Ten links]</h1><ul><li><a href="1">[First link]</a></li>
    <li><a href="2">[Second link]</a> [with a remark]</li></ul><p><a href="3">[A paragraph that is one long link to another page.]</a></p>
    <table><tr><th>[Year]</th><th>[Rain]</th></tr><tr><td>[1999]</td><td>[12 mm]</td></tr></table></article>
    <section class="comments"><p>I liked it a lot.</p></section><footer>Imprint</footer></body>""",
    """<nav><a href="/a">News</a> <a href="/b">Sport</a></nav><main class="with-menu"><h2>[Rain again]</h2>
    <p>[It rained on Monday, and it will rain again tomorrow, says the office.]</p><aside class="related"><ul><li><a href="x">More rain</a></li></ul></aside>
    <p>[Bring a coat.]</p></main><aside class="sidebar"><p>Subscribe to our letter.</p></aside>""",
    """<div class="site-header"><p>Welcome to our pages.</p></div><div class="entry-content is-wide"><p>[Short.]</p><blockquote>[A quote of some words.]</blockquote>
    <ol><li>[One thing to do]</li><li>[Another thing to do]</li></ol></div><div class="site-footer"><p>All rights reserved.</p></div>""",
]


@pytest.mark.parametrize("page", WRITTEN)
def test_whole_articles_of_written_pages(model, page):
    blocks = leaf_blocks(page)
    wrong = [b.text for b, main in zip(blocks, model.labels(blocks)) if main != ("[" in b.text)]
    assert wrong == []


def test_deep_pages_take_no_longer(model):
    start = time.process_time()
    model.extract("".join(f'<div class="a{k % 50}">x' for k in range(60_000)))
    assert time.process_time() - start < 5


def test_accuracy_on_pages_not_seen_in_training(model):
    right = total = 0
    for page, labels in page_layouts.example_pages(200, seed=99):
        found = model.labels(leaf_blocks(page))
        right += sum(a == b for a, b in zip(found, labels))
        total += len(labels)
    assert right / total > 0.97


def test_decoding_finds_the_best_of_all_labellings(model):
    blocks = leaf_blocks(PAGE)
    support = [model._support(b) for b in blocks]

    def value(labels):
        return (model.begins[labels[0]] + sum(s for s, x in zip(support, labels) if x)
                + sum(model.follows[a, b] for a, b in zip(labels, labels[1:])))

    assert value([int(x) for x in model.labels(blocks)]) == pytest.approx(max(map(value, product((0, 1), repeat=len(blocks)))))


def test_marginals_equal_a_sum_over_all_labellings():
    chance = np.random.default_rng(1)
    unary, follows, begins = chance.normal(size=(2, 4, 2)), chance.normal(size=(2, 2)), chance.normal(size=2)
    real = np.array([[True] * 4, [True, True, False, False]])
    single, double = main_text._marginals(unary, follows, begins, real)
    pairs = np.zeros((2, 2))
    for p, length in enumerate((4, 2)):
        ways = list(product((0, 1), repeat=length))
        chances = np.array([np.exp(begins[w[0]] + sum(unary[p, k, x] for k, x in enumerate(w)) + sum(follows[a, b] for a, b in zip(w, w[1:])))
                            for w in ways])
        chances /= chances.sum()
        for k in range(length):
            assert single[p, k, 1] == pytest.approx(sum(c for c, w in zip(chances, ways) if w[k]))
        for c, w in zip(chances, ways):
            for a, b in zip(w, w[1:]):
                pairs[a, b] += c
    assert double == pytest.approx(pairs)


def test_odd_pages(spark, model):
    pages = [None, "", "plain", "<p>", "<", "<div", "a<b>c</b></i></p>d", "<p " + "x" * 100_000, "<div>" * 3000 + "deep", "<!-- never closed <p>x", "&#0; &bogus; &#x110000;"]
    rows = spark.createDataFrame(list(enumerate(pages)), "id long, html string")
    found = rows.select("id", main_text.extract_main_text(F.col("html"), model).alias("text")).orderBy("id").collect()
    assert [r.text for r in found[:2]] == ["", ""] and all(r.text is not None for r in found)
    assert spark.createDataFrame([], "html string").select(main_text.extract_main_text(F.col("html"), model)).collect() == []
