"""Page text and vector operators against brute force and known answers."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from salescope.llm import html_text, neighbours, vector_dedup

PAGE = """<html><head><title>T</title><script>var t = "</p>";</script></head><body class="has-sidebar">
<header><h2>Site</h2></header><div id="menu"><a href="/">Home</a></div><article><h1>Ti&amp;tle</h1>
<p>A first <b>long</b>ish   paragraph,<br>with words.<p>Short</p></article><div class="comments"><p>I liked it, thank you.</p></div>
<form>Name <input></form><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (3, "v", ""), (None, "w", "plain < text"), (5, "x", "<p" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = html_text.extract_text(pages).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "Ti&tle\n\nA first longish paragraph, with words.\n\nShort"
    assert texts[2] == texts[3] == ""
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_wrappers_do_not_hide_the_article(spark):
    menu = '<nav><a href="/">Home</a></nav>'
    body = "<h1>The old bridge</h1>" + "".join(f"<p>The bridge carried carts, people and cattle in the year {1700 + i}.</p>" for i in range(4))
    wraps = [("<form>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<form><article>", "</article></form>"),
             ("<article data-title='The hidden city'>", "</article>")]
    rows = [(i, "u", f"<body>{a}{menu}{body}{b}</body>") for i, (a, b) in enumerate(wraps)]
    rows += [(i, "u", f"<body>{menu}<article>{body}</article><div hidden><article>Unseen</article></div></body>") for i in range(9, 40)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:
        assert r.text.startswith("The old bridge\n\nThe bridge carried") and r.text.endswith("1703."), r


def test_articles_beside_the_article_are_left_out(spark):
    body = "".join(f"<p>The bridge carried carts, people and cattle in the year {1700 + i}.</p>" for i in range(4))
    other = "<p>Another story that has a full sentence, too.</p></article>"
    beside = [f'<section class="related"><article class="card">{other}</section>', f'<aside><article class="teaser">{other}</aside>',
              f'<section id="comments"><article class="media">{other}</section>']
    rows = [(i, "u", f"<body><article>{body}</article>{part}</body>") for i, part in enumerate(beside * 5)]
    rows += [(99, "u", f'<body><article><div class="article-body form-2">{body}</div></article></body>')]
    for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text.count("The bridge") == 4 and "Another story" not in r.text, r


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(0)
    for _ in range(200):
        n = draw.randrange(1, 8)
        costs = [draw.uniform(-2, 2) for _ in range(n)]
        edges = {(i, j): draw.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if draw.random() < 0.5}
        price = lambda labels: sum(max(0, -c) if x else max(0, c) for x, c in zip(labels, costs)) + sum(
            w for (i, j), w in edges.items() if labels[i] != labels[j])
        cheapest = min(map(price, itertools.product([False, True], repeat=n)))
        assert abs(price(html_text.minimum_cut(costs, edges)) - cheapest) < 1e-6


def vectors(spark, n=900):
    """Clusters of near-equal vectors, exact copies, and vectors that cannot be compared."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(n // 3, 16))
    x = np.concatenate([centres, centres + draw.normal(size=centres.shape) * 0.05, centres[: n - 2 * (n // 3)]])
    rows = [(i, v.tolist(), i % (n // 3) % 3) for i, v in enumerate(x)]
    odd = [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] + [1.0] * 15, 1), (n + 3, [None] + [1.0] * 15, 1),
           (n + 4, x[0].tolist(), None), (n + 5, [1.0, 2.0], 0), (n + 6, [], 0), (5, x[5].tolist(), 5 % 3)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_nearest_neighbours_are_exact(spark):
    x, table = vectors(spark)
    table = table.withColumn("rank", F.lit(0))
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, 7).where("query_id < 900").toPandas()
    all_vectors = np.concatenate([x, x[:1]])
    ids = np.append(np.arange(900), 904)
    for i in range(0, 900, 50):
        distance = np.sqrt(((all_vectors - x[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        own = found[found["query_id"] == i].sort_values("rank")
        assert own["vec_id"].tolist() == ids[np.lexsort((ids, distance))[:7]].tolist()
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_vector_groups_match_brute_force(spark):
    x, table = vectors(spark)
    found = vector_dedup.link_vectors(table).toPandas().set_index("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(900) % 300 % 3
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = found.loc[range(900), "n_links"].to_numpy()
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.9 * near.sum() > 0
    assert (found.loc[900:906, "n_links"] == 0).all() and found.loc[900:906, "kept"].all()
    assert vector_dedup.link_vectors(table.limit(0)).count() == 0
