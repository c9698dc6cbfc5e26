"""Main text of pages and nearest neighbours. All pages and vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from tagflow.llm import neighbours
from tagflow.llm.neighbours import nearest_neighbours
from tagflow.llm.wrappers import extract_text, main_text


def plain(topic):
    return (
        f"<html><body><div class=top>Big Site<p>Call us</p></div><div><h2>{topic} news</h2><p>{topic} one  two\nthree &amp; more"
        f"<p>What {topic} do all day long</div><div id='comments'><p>me too</p></div><div>Copyright Big Site</div></body></html>"
    )


def test_pages(spark):
    article = "<nav><a>Home</a></nav><article><h1>Title</h1><p><b>Bold<br>text<p>next</article><aside>More</aside><footer>&copy;</footer>"
    rows = [(k, f"http://plain.example/{k}", plain(t)) for k, t in enumerate(("cats", "dogs", "birds", "fish", "cows"))]
    rows += [(10, "http://other.example/", article), (11, None, None), (12, "x", ""), (13, "x", "<p>cut <b off"), (10, "http://other.example/", article)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == "cows news\ncows one two three & more\nWhat cows do all day long"
    assert (got[10], got[11], got[12]) == ("Title\nBold text\nnext", "", "")


def test_pages_in_several_slices(spark):
    """Long pages, with and without an article, that one record batch holds but one slice does not."""
    body = lambda k: f"<p>Page {k} " + f"has {k} long words " * 4000
    rows = [(k, "http://long.example/", f"<article>{body(k)}</article>" if k % 50 else body(k)) for k in range(100)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r.page_id: r.text for r in got} == {k: main_text(html) for k, _, html in rows}


def test_articles_are_kept_whole():
    """Text in several articles, under telling ids, or outside a short teaser."""
    text = lambda k: f"Part {k} of a long report on what the council decided about the old bridge last week."
    page = lambda body: f"<html><body><nav>Menu</nav>{body}<footer>Imprint</footer></body></html>"
    two = page(f"<article><p>{text(1)}</p></article><article><p>{text(2)} {text(3)}</p></article>")
    assert main_text(two) == f"{text(1)}\n{text(2)} {text(3)}"
    ids = page(f"<article><section id='social-security'><h2 id='related-work'>Related work</h2><p>{text(1)}</p></section>"
               f"<div class='social-links'>Like us</div><div class='box site-nav'>Home</div><ul id='related-posts'><li>More</li></ul></article>")
    assert main_text(ids) == f"Related work\n{text(1)}"
    teaser = page("<article>Win a car!</article><div>" + "".join(f"<p>{text(k)}</p>" for k in range(5)) + "</div>")
    assert main_text(teaser).split("\n")[-5:] == [text(k) for k in range(5)]


def test_template_of_uneven_pages(spark):
    """Neither long styles, a short page nor pages that name their main part keep a host's menu in the text."""
    style = "<style>" + "p { color: red } " * 100 + "</style>"
    page = lambda text: f"{style}<body>Shop<div>Menu of all</div><div><p>{text}</p></div></body>"
    texts = [f"Page {k} tells of {k} things that no other page has" for k in range(20)] + ["Hi"]
    rows = [(k, "http://uneven.example/", page(t)) for k, t in enumerate(texts)]
    rows += [(100 + k, "http://uneven.example/", f"<div>Menu of all</div><main>Main {k}</main>") for k in range(60)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(20)] == texts[:20] and got[159] == "Main 59"


def test_labelled_parts():
    html = "<header>Site</header><main><div class='ad-slot'>Buy</div><form>Mail</form><p>Text<script>1</script></p><div role='alert' class='cookie'>OK?</div></main>"
    assert main_text(html) == "Text"


def test_neighbours(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(2000, 8))
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3050, [0.0] * 8), (3100, [float("nan")] * 8), (3150, [None] * 8)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    near = x @ x.T / np.outer(*[np.linalg.norm(x, axis=1)] * 2)
    want = {q: sorted((i for i in range(2000) if i != q), key=lambda i: (-round(near[q, i], 12), i))[:5] for q in range(0, 2000, 50)}
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in want}
    assert len(got) == 200 and found[100] == [101, 102, 103, 104, 105]
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 200
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbours_in_many_parts(spark, monkeypatch):
    """Leaves and queries that are cut into many parts give each query one whole list."""
    for name, value in {"ROW_BLOCK": 16, "QUERY_BLOCK": 4, "ROW_BLOCKS": 2, "QUERY_BLOCKS": 2, "LEAF": (20, 100)}.items():
        monkeypatch.setattr(neighbours, name, value)
    x = np.random.default_rng(5).normal(size=(1500, 6))
    x[:500] = x[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, recall=1.0).collect()
    near = x @ x.T / np.outer(*[np.linalg.norm(x, axis=1)] * 2)
    want = {(q, i) for q in range(0, 1500, 20) for i in sorted((i for i in range(1500) if i != q), key=lambda i: (-round(near[q, i], 12), i))[:5]}
    assert len(got) == len({(r.query_id, r["rank"]) for r in got}) == len(want)
    assert len({(r.query_id, r.vec_id) for r in got} & want) >= 0.95 * len(want)
