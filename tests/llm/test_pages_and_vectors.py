"""Page, address and vector operators on small odd tables."""

from __future__ import annotations

import itertools
import time

import numpy as np
from pyspark.sql import functions as F

from stovetop.llm import html_text, url_filter, vector_duplicates

# Made-up pages with what usually surrounds an article.
PAGE = """<html><head><title>Not this</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul></nav><script>var t="</p>";</script>
<article><h1>A &amp; B</h1><p>First   <b>bold</b>\n text.<br><p>Second text.<div class="ad">Buy now.</div><p>Third text here.</p></article>
<section id="comments"><div class="comment">I liked this a lot.</div></section><footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(PAGE,), (None,), ("",), ("<p",), (PAGE,)], "html string")
    found = [r.t for r in pages.select(html_text.main_text(F.col("html")).alias("t")).collect()]
    article = "A & B\nFirst bold text.\nSecond text.\nThird text here."
    assert found[0] == found[4] == article and found[1:3] == ["", ""]
    assert pages.limit(0).select(html_text.main_text(F.col("html"))).count() == 0


def test_blocks():
    def read(html):
        return [block.text for block in html_text.blocks(html)]

    assert read("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> and <ruby>k<rt>y</rt></ruby>.<p>End") == ["Let x=2 and ky.", "End"]
    assert read("<p>a<!-- b --></p><!-- c <p>d</p></div>e</section>") == ["a", "c", "d", "e"]
    # A path holds each name once, and forgets what is closed.
    deep, flat, other = html_text.blocks('<div class=a><div class="a b">x</div></div><div class="b a">y</div><div class=a>z')
    assert np.allclose(deep.path.vector, flat.path.vector) and not np.allclose(deep.path.vector, other.path.vector)


def test_deeply_nested_pages():
    for page in ("<div>x" * 100_000, "<div class=a><i>x" * 30_000 + "</p>" * 30_000, "<!--<p>x" * 50_000):
        began = time.process_time()
        assert len(html_text.blocks(page)) == page.count("x")
        assert time.process_time() - began < 10


def test_labeller_on_unseen_pages():
    rng = np.random.default_rng(77)
    pages = [html_text.example_page(rng) for _ in range(200)]
    found = html_text.trained_model().main([html_text.vectors(page) for page, _ in pages])
    right = np.concatenate([own == labels.astype(bool) for own, (_, labels) in zip(found, pages, strict=True)])
    assert right.mean() > 0.98


def test_listed_rules_and_mined_ones(spark):
    urls = {
        1: ("https://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("http://www.example.com/de/5#top", "www.example.com", "/de/5", "example.com/de/", "block"),
        3: ("http://example.net/de/5", "example.net", "/de/5", "net/", "block"),
        4: ("http://notexample.com/de/", "notexample.com", "/de/", None, "block"),  # blocked by two rules' addresses
        5: ("x.org/fr/", "", "", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("https://b.org/fr/a b\n", "b.org", "/fr/a b\n", "org/fr/", "allow"),
        8: ("http://c.com/en/", "c.com", "/en/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, x[0], "odd") for i, x in urls.items()], "page_id long, url string, host string")
    found = url_filter.judge(pages).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: x[1:] for i, x in urls.items()}
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_mined_rules_match_brute_force(spark):
    """Made-up token sets; ``x`` and ``y`` only occur together, and many share thirty tokens."""
    rng = np.random.default_rng(8)
    shared, rows = [f"s{i}" for i in range(30)], []
    for _ in range(600):
        own = [t for t in "abcdef" if rng.random() < 0.5] + (["x", "y"] if rng.random() < 0.4 else [])
        blocked = {"a", "b"} <= set(own) or {"c", "x"} <= set(own) or rng.random() < 0.1
        rows.append((own + (shared if rng.random() < 0.5 else []), "block" if blocked else "allow", str(rng.choice(["one/", "two/"]))))
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string, rule string")
    found = {
        tuple(sorted(items)): r.confidence for r in url_filter.mine(labelled, 0.03, 0.9).collect() for items in itertools.product(*r["items"])
    }
    # The thirty tokens stand and fall together, so one of them is enough for the comparison.
    want, names = {}, [*"abcdefxy", "s0"]
    for size in range(1, len(names) + 1):
        for items in itertools.combinations(sorted(names), size):
            fits = [(verdict, rule) for tokens, verdict, rule in rows if set(items) <= set(tokens)]
            hits = [n for rule in ("one/", "two/") if (n := fits.count(("block", rule))) >= 0.03 * len(rows)]
            if len(hits) == 2 and sum(hits) >= 0.9 * len(fits):
                want[items] = sum(hits) / len(fits)
    least = {x: c for x, c in want.items() if not any(tuple(t for t in x if t != out) in want for out in x)}
    assert {x: c for x, c in found.items() if not set(x) & set(shared[1:])} == least and ("a", "b") in least and ("c", "y") in least


def test_cover_tree_computes_few_distances(monkeypatch):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(40, 32)), 50, axis=0) + rng.normal(size=(2000, 32)) * 0.05
    unit, computed, plain = points / np.linalg.norm(points, axis=1, keepdims=True), [], vector_duplicates.distances
    monkeypatch.setattr(vector_duplicates, "distances", lambda x, y: computed.append(len(x) * len(y)) or plain(x, y))
    tree = vector_duplicates.cover_tree(unit)
    assert sum(computed) < 0.1 * len(unit) ** 2

    def check(node):
        assert plain(unit[[node.center]], unit[node.points]).max() <= node.radius + vector_duplicates.SLACK
        if node.children:
            assert sorted(np.concatenate([child.points for child in node.children])) == sorted(node.points)
            for child in node.children:
                check(child)

    check(tree)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 16))
    points = np.concatenate([c + rng.normal(size=(25, 16)) * 0.12 for c in centers] + [rng.normal(size=(80, 16)), centers[:3], centers[:3]])
    labels = rng.integers(0, 3, len(points))
    rows = [(i, p.tolist(), int(x)) for i, (p, x) in enumerate(zip(points, labels, strict=True))]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(len(points))
    for _ in points:
        component = np.where(near, component, len(points)).min(1)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, points[0].tolist(), None), (904, [1.0, None], 1)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: tuple(r)[1:] for r in vector_duplicates.near_duplicate_vectors(vectors).collect()}
    for i in range(len(points)):
        assert found[i] == (near[i].sum() - 1, component[i], component[i] == i)
    assert all(found[i] == (0, i, True) for i, _, _ in odd)
    assert vector_duplicates.near_duplicate_vectors(vectors.limit(0)).count() == 0
