"""Web pages and embeddings: exact round trips and recall against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffrisk.llm import main_text, nearest, web_archive

PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">Cookies, ok?</div>
<div id="wrap"><div class="content"><h2>Title &amp; more</h2><p>One, two, three   sentences, many of them.<p>Ok.</p>
<ul><li>first<li>second</ul><form><p>Sign up, now, please</p></form></div><aside>Side, side</aside></div>
<div class="comments"><p>I think, therefore, I comment, a lot, lot, lot</p></div><footer>c</footer><script>x="</p>"</script>"""


def test_main_text_without_surroundings(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "plain"), (4, "w", "plain")],
                                  "page_id long, url string, html string")
    got = sorted(map(tuple, main_text.extract_main_text(pages.withColumn("text", F.lit(1))).collect()), key=str)
    text = "Title & more\nOne, two, three sentences, many of them.\nOk.\nfirst\nsecond"
    assert got == [(1, "u", text, len(text)), (2, None, "", 0), (3, "v", "", 0), (4, "w", "plain", 5), (4, "w", "plain", 5)]


ARTICLE = "<article><h1>Title here</h1>" + "<p>A long sentence, with commas, and more words.</p>" * 6 + "</article>"


@pytest.mark.parametrize("page", [
    '<div class="page has-sidebar">{}<div class="sidebar">Side</div></div>', '<div class="post no-comments">{}</div>',
    '<form id="main"><div class="menu">Menu</div>{}</form><footer>Foot</footer>', '<div class="widget">{}</div>'])
def test_articles_in_oddly_named_containers(page):
    assert main_text.main_text(page.format(ARTICLE)) == "\n".join(["Title here"] + ["A long sentence, with commas, and more words."] * 6)


def test_long_comments_are_no_article():
    page = '<div><p>A short article, here.</p></div><div class="comments">' + "<p>I think, so, too.</p>" * 50 + "</div>"
    assert main_text.main_text(page) == "A short article, here."


@pytest.mark.parametrize("tag", ["<b>", "<div>", "</i><b>"])
def test_pages_with_very_many_open_elements(tag):
    """Takes seconds; work that grew with the square of the page would take hours."""
    assert main_text.main_text("Start " + (tag + "x ") * 100_000).startswith("Start")


def test_archives_round_trip_with_segments_and_revisits(spark, tmp_path):
    html = {1: "short", 2: "ä\r\n\r\nWARC/1.1\r\n" * 9000, 3: "same " * 400, 4: "same " * 400, 5: None, 6: "short", 9: "same " * 400}
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "archives"))
    got = {r.page_id: r for r in web_archive.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert set(got) == set(html) and all(r.complete or r.record_type == "revisit" for r in got.values())
    for i, h in html.items():
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 9) if i in (3, 4) else ("response", None))
        assert got[i].payload == (None if i in (3, 4) else data)


def test_missing_segments_are_told():
    text = "x" * 50_000
    records = list(web_archive.page_records(1, "u", text, len(text), "00" * 20, None, 0))
    assert len(records) > 2
    part = lambda number, total, block: {"number": number, "kind": "response" if number == 1 else "continuation", "total": total,
                                         "url": "u", "refers": None, "digest": None, "block": block}
    assert web_archive.assemble("<urn:x-page:1#0>", [part(1, 0, b"ab"), part(3, 6, b"ef")])[-1] is False


@pytest.mark.parametrize("cell", [40, 8192])
def test_nearest_vectors_recall(spark, monkeypatch, cell):
    monkeypatch.setattr(nearest, "CELL_VECTORS", cell)
    x = np.random.default_rng(1).normal(size=(400, 16))
    x[100:160] = x[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = {}
    for r in nearest.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    assert set(got) == set(range(0, 400, 20))
    for q, near in got.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(400), d)) if i != q][:10]
        assert sorted(near) == list(range(1, 11)) and all(s == pytest.approx(d[i]) for i, s in near.values())
        hits += len({i for i, _ in near.values()} & set(best))
    assert hits >= 0.9 * 10 * len(got)
    assert [got[120][k][0] for k in range(1, 11)] == list(range(100, 110))


def test_cells_are_found_by_descent():
    random = np.random.default_rng(4)
    points = np.round(random.normal(size=(500, nearest.PROJECTED)), 1)  # many equal coordinates
    cells = nearest.Cells(points, 20)
    home = np.array([cells.holding(p) for p in points])
    assert np.bincount(home).max() <= 20
    for p in random.normal(size=(50, nearest.PROJECTED)):
        far = ((points - p) ** 2).sum(axis=1)
        for limit in (0.0, 2.0, 6.0):
            near = cells.within(p, limit)
            assert len(near) == len(set(near)) and cells.holding(p) in near and set(home[far <= limit]) <= set(near)
        assert cells.within(p, 0.0) == [cells.holding(p)]
    same = nearest.Cells(np.zeros((50, nearest.PROJECTED)), 20)
    assert same.within(np.ones(nearest.PROJECTED), 0.0) == [same.holding(np.zeros(nearest.PROJECTED))]


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(none).count() == 0


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest.nearest_vectors(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest.nearest_vectors(table.limit(0), table).count() == 0
