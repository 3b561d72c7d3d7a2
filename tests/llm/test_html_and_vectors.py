"""HTML text, hard negatives and whitening on pages and vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestload.llm import hard_negatives, html_text, whitening

PAGES = "page_id bigint, url string, html string, page string, templates string"
PROSE = "The river rose in spring and fell again before the first warm days of the year."


def text_of(html):
    return html_text.PageReader(html).text()


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("<nav>Home</nav><article><h1>A &amp; B</h1><p>one\n  two<br>three<p>four</article><footer>(c)</footer>", "A & B\none two three\nfour"),
    ("<article><header><h1>Title</h1></header><p>Text<script>var a='</p>'</script> goes on<button><div>Share</div></button>.</p>"
     "<section id=comments><p>First!</p></section><article><p>Me too</p></article></article>", "Title\nText goes on."),
    ("<form><main><ul><li>a<li>b <b>c</b></ul><div class='cookieNotice x'>We use cookies</div></main></form>", "a\nb c"),
    ("<nav><a>Menu left open<article><p>Text</p></article>", "Text"),
    ("<head><title>T</title><p>No body tag</p><aside><article>Teaser</article></aside><table><tr><td>1<td>2</table>", "No body tag\n1\n2"),
    ("<div class='has-sidebar'><p>Kept</div><div class=sidebar>Gone</div>", "Kept"),
    ("</p></div>&lt;stray&gt; &amp end tags <!-- note -->&#8364;", "<stray> & end tags €"),
])
def test_text_of_a_page(html, text):
    assert text_of(html) == text


def test_deep_and_long_pages_are_read_whole():
    assert text_of("<div>" * 50_000 + "deep") == "deep"
    assert text_of("<p>" + "word " * 300_000) == ("word " * 300_000).strip()
    assert text_of("<p>a<b>" * 50_000).count("\n") == 49_999


def site(n):
    """Pages without helpful markup: a link box recurs, a quoted paragraph too, every text is its own."""
    box = "<div><div><p>Our other offers</p></div></div>"
    return [(i, f"http://Site.example/{i}", f"<div>{box}<div><p>{PROSE}</p><p>Page {i}</p></div></div>", "x", "y") for i in range(n)]


def test_recurring_subtrees_go_but_not_paragraphs_or_copies(spark):
    copies = [(100 + i, f"http://copies.example/{i}", "<div><div><p>One text, many times</p></div></div>", None, None) for i in range(20)]
    odd = [(None, None, None, None, None), (7, None, "", None, None)]
    rows = site(12)
    pages = spark.createDataFrame([*rows, rows[0], *copies, *odd], PAGES)
    texts = {}
    for r in html_text.main_text(pages).collect():
        texts.setdefault((r.page_id, r.url), []).append(r.text)
    assert texts[3, "http://Site.example/3"] == [f"{PROSE}\nPage 3"]
    assert texts[0, "http://Site.example/0"] == [f"{PROSE}\nPage 0"] * 2
    assert texts[105, "http://copies.example/5"] == ["One text, many times"]
    assert texts[None, None] == [""] and texts[7, None] == [""]
    rare = html_text.main_text(spark.createDataFrame(site(9), PAGES)).where("page_id = 3").first()
    assert rare.text == f"Our other offers\n{PROSE}\nPage 3"
    assert html_text.main_text(spark.createDataFrame([], PAGES)).count() == 0


@pytest.mark.parametrize("rows, width, others", [(1, 1, 1), (3, 5, 70), (130, 70, 200), (300, 64, 257)])
def test_strassen_products_are_exact(rows, width, others):
    rng = np.random.default_rng(rows)
    a, b = (rng.integers(-(1 << 27), 1 << 27, (n, width)) for n in (rows, others))
    assert (hard_negatives.inner_products(a, b) == a @ b.T).all()


def plain_negatives(rows, positives=2, negatives=3):
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lb) for i, lb, v in rows)
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(anchor, i, rank, s[1], -p, -s[0]) for rank, s in enumerate(fit, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 32)      # several blocks and tasks
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), rng.integers(-2, 4, 6).tolist()) for i in range(300)]      # many ties
    odd = [(None, 1, [1] * 6), (1000, None, [1] * 6), (1010, 1, None), rows[0], rows[7]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "id bigint, label int, vector array<bigint>, score string")
    found = hard_negatives.hard_negatives(df, F.col("id") % 10 == 0, positives=2, negatives=3)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(False)).count() == 0


def test_whole_vectors_leave_out_odd_components(spark):
    rows = [(1, [0.5, -0.001], 1), (2, [float("nan"), 1.0], 1), (3, [None, 1.0], 1), (4, None, 1), (5, [float("-inf")], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert [r.vector for r in hard_negatives.whole_vectors(df, 256).orderBy("id").collect()] == [[128, -1], None, None, None, None]


@pytest.mark.parametrize("eigenvalues", [[9.0, 4, 1, 0.5], [5.0, 5, 5, 3, 3, 0], [1e9, 1, 1 - 1e-13, 1e-2], [7.0], [0.0, 0]])
def test_eigenpairs_and_counts(eigenvalues):
    n = len(eigenvalues)
    q = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0]
    matrix = q @ np.diag(eigenvalues) @ q.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, n)
    top = max(eigenvalues)
    assert np.allclose(values, [e for e in eigenvalues if e > 0], rtol=1e-12, atol=1e-14 * top)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * top)
    shifted = matrix - 2 * np.eye(n)
    assert whitening.count_above(shifted, 0.1) == sum(e > 2.1 for e in eigenvalues)


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((400, 5)) * [900, 300, 90, 30, 9]).astype(np.int64) + 1_000_000
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000 + i, rows[0][1], 1) for i in range(50)] + [(None, rows[1][1], 1), (2000, None, 1), (2001, [], 1), (2002, [1, 2], 1)]
    df = spark.createDataFrame(rows + odd, "id bigint, x array<bigint>, n int")
    got = whitening.whitened(df, components=3).toPandas()
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 3 * 451 and set(got["n"]) == {n}
    own = got[got["id"] < 400].sort_values(["id", "component"])
    found, expected = own["whitened"].to_numpy().reshape(-1, 3), (x - total / n) @ vectors[:, :3] / np.sqrt(values[:3])
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-8)
    assert (own["deviation"].to_numpy()[::3] == ((n * x - total) ** 2).sum(1)).all()
    assert np.allclose(own["explained"].to_numpy()[:3], values[:3] / values.sum())
    assert got["identity_error"].max() < 1e-9
    assert whitening.whitened(df.limit(0)).count() == 0
    assert whitening.whitened(df.where("id >= 1000 and id < 1050")).count() == 0       # one vector: no variance
