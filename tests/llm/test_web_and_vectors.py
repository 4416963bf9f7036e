"""Page text, web archives and vector search."""

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from replicant.llm import archives, page_text, vector_search


def test_page_text_follows_layout():
    page = """<html><head><title>no</title><style>p{}</style></head><body><h1>Fish &amp; chips</h1><p>One   two<br>three<p>Next <b>bold</b>
    <ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul><div style="display: none">gone</div><div hidden>gone</div>
    <table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table>after<pre>a
  b</pre><script>if (a<b) "</p>"</script>end <a title="x > y">link</a></b></div>"""
    assert page_text.page_text(page) == (
        "Fish & chips\n\nOne two\nthree\n\nNext bold\n\n- a\n- b\n  1. x\n  2. y\n- c\n\nName       Qty\nApple pie  3\n\nafter\n\na\n  b\n\nend link")


def test_only_attributes_hide_elements():
    page = """<a title="Ten hidden gems">a</a> <b class="col hidden md:block">b</b> <i aria-label='show hidden files'>c</i> <u data-style="display:none">d</u>
    <s title="style=display:none">e</s> <b hidden style="display: inline">f</b>
    <b HIDDEN>1</b><b id=x hidden="">2</b><b class="a" style="color: red; Display : none">3</b><b style=visibility:hidden>4</b><b hidden/>5</b>"""
    assert page_text.page_text(page) == "a b c d e f"


def test_visible_parts_of_hidden_elements_are_shown():
    pages = {
        "<div style='visibility:hidden'>no<p>no<b style='visibility: visible'>yes <i>too</i></b> no</div>end": "yes too\n\nend",
        "<p>a<b style=visibility:hidden>no</b>b": "a b",
        "<div style=display:none>no<b style='visibility:visible; display:block'>no</b></div>end": "end",
        "<svg visibility=hidden><text>no</text><text visibility=visible>yes</text></svg>": "yes",
        "<ol><li>a<li style=visibility:collapse>no<li>c</ol>": "1. a\n3. c",
    }
    assert {html: page_text.page_text(html) for html in pages} == pages


def test_lists_count_as_told():
    pages = {
        "<ol start=5><li>a<li>b<li value='9'>c<li>d</ol>": "5. a\n6. b\n9. c\n10. d",
        "<ol reversed><li>a<li>b<ol start=x><li>c</ol><li>d</ol>": "3. a\n2. b\n  1. c\n1. d",
        "<ol start=-1 reversed><li>a<li value>b</ol>": "-1. a\n-2. b",
        f"<ol start={'9' * 5000}><li>a</ol>": "999999999. a",
    }
    assert {html: page_text.page_text(html) for html in pages} == pages


def test_cells_over_several_columns_and_rows_keep_the_others_in_place():
    rows = "<tr><th>Region<th colspan=2>Sales<th>Note<tr><td rowspan=2>North<td>1<td>22222<td>x<tr><td>3<td>4<td>y<tr><td>South<td>5<td>6<td>z"
    assert page_text.page_text(f"<table>{rows}</table>").split("\n") == [
        "Region  Sales     Note",
        "North   1  22222  x",
        "        3  4      y",
        "South   5  6      z",
    ]
    pages = {
        "<table><tr><td colspan=1000>a<td>b<tr><td>c<td>d</table>": "a    b\nc  d",
        "<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>": "a  b\n   c\nd  e",
        "<table><tr><td colspan=2>a long heading<td>b<tr><td>c<td>d<td>e</table>": "a long heading  b\nc  d            e",
        "<table><tr><td colspan=0 rowspan=-4>a<td colspan=many>b<tr><td>c<td>d</table>": "a  b\nc  d",
    }
    assert {html: page_text.page_text(html) for html in pages} == pages


def test_heads_end_without_a_tag():
    head = "<html><head> <meta charset=utf-8><title>T</title><template><p>no</template><style>p{}</style>\n"
    for rest in ("<h1>Hello</h1><p>text", "Hello<p>text", "</head><p>Hello<p>text", "<body><p>Hello<p>text", "<b>Hello</b><p>text"):
        assert page_text.page_text(head + rest) == "Hello\n\ntext"


def test_formulas_and_labels_of_drawings_are_shown():
    pages = {
        '<p><svg class="i"/> Download</p>': "Download",
        "<p>So <math><semantics><mrow><mi>E</mi>\n<mo>=</mo>\n<mi>m</mi></mrow><annotation>E=m</annotation></semantics></math> holds": "So E=m holds",
        "<math><mfrac><mn>1</mn><mn>2</mn></mfrac><mspace/><mtext>of <b>all</b></mtext></math>!": "1 2 of all!",
        "<svg><title>no</title><defs><text>no</text></defs>no<path d='M0'/><g><text>Inlet</text><text x=9>Pump</text></g><text display=none>no</text></svg>": "Inlet Pump",
        "<svg><text><tspan x=0>two</tspan><tspan x=0>lines</tspan><![CDATA[ <3]]></text></svg>": "two lines <3",
        "<p>a<svg><foreignObject><div>box</div></foreignObject><desc>no</desc></svg>b": "a\nbox\nb",
        "<svg><switch><text>one</text><text>other</text></switch></svg>": "one",
        "<svg><path><p>never closed": "never closed",
    }
    assert {html: page_text.page_text(html) for html in pages} == pages


def test_odd_pages_give_a_defined_text(spark):
    pages = [None, "", "no markup < at > all", "<p", "<div>" * 20_000 + "deep", "<table><td>x", "</p></b>y", "<!-- open"]
    rows = spark.createDataFrame([(i, html, "t") for i, html in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in page_text.extract_text(rows, ("page_id", "text")).collect()}
    assert [found[i] for i in range(8)] == ["", "", "no markup < at > all", "", "deep", "x", "y", ""]
    assert page_text.extract_text(rows.union(rows), ("page_id",)).count() == 16 and page_text.extract_text(rows.limit(0), ("page_id",)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    big, other = "<p>" + "ab" * 600, "ñ" * 500
    pages = [(None, "n", big), (1, "http://a/ x", big), (5, None, big), (3, "u", big), (2, "u\r\nX: y", "small"), (4, "u", "small"), (6, "u", None), (7, "u", other), (8, "u", other)]
    written = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "a"))
    rows = {r.record_id: r for r in archives.read_archives(written).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 5, 3: 5, 7: 8} | dict.fromkeys([None, 2, 4, 5, 6, 8])
    for number, _, html in pages:
        payload = (html or "").encode()
        r = rows[number]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (payload if r.record_type == "response" else None)
    assert archives.read_archives(archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))).count() == 0


def test_wide_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for name in ("a", "b/c", "d"):
            with package.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 20)
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    file = pa.BufferReader(data.getvalue())
    members = archives.stored_members(file)
    assert {name: file.read_at(m.size, m.start) for name, m in members.items()} == {name: name.encode() * 20 for name in ("a", "b/c", "d")}


def test_neighbours_are_nearly_all_found(spark):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(12, 24))[rng.integers(0, 12, 4000)] + 0.6 * rng.normal(size=(4000, 24))).tolist()
    vectors[100:400] = [vectors[50]] * 300
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, score long").repartition(4)
    rows = vector_search.nearest_neighbours(table, table.filter("vec_id % 50 = 0"), 5).collect()
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = {(r.query_id, r["rank"]): r for r in rows}
    assert len(rows) == 80 * 5
    hits = 0
    for query in range(0, 4000, 50):
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(4000), -score.round(12)))[:5]
        mine = [found[query, rank] for rank in range(1, 6)]
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in mine)
    assert hits >= 0.9 * len(rows)
    assert [found[50, rank].vec_id for rank in range(1, 6)] == [100, 101, 102, 103, 104]
    assert vector_search.nearest_neighbours(table.limit(0), table, 5).count() == 0


@pytest.mark.parametrize("exact", [False, True])
def test_repeated_rows_count_once(spark, exact):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (7, vectors[7].tolist()), (0, vectors[9].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.filter("vec_id IN (0, 20)"), 4, exact=exact).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def nearest(query):
        # The first key stands on two vectors, either of which may count.
        for first in (0, 9):
            own = unit.copy()
            own[0] = unit[first]
            score = own @ own[query]
            score[query] = -2
            yield np.lexsort((np.arange(60), -score.round(12)))[:4].tolist()
    for query in (0, 20):
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] in list(nearest(query))


def test_near_vectors_share_a_list_among_thousands():
    # Vectors lie in small groups, about one for each list.
    rng = np.random.default_rng(11)
    middles = rng.standard_normal((4096, 32))
    vectors = vector_search.unit(np.repeat(middles, 8, axis=0) + 0.5 * rng.standard_normal((8 * 4096, 32)))
    graph = vector_search.CentroidGraph(vector_search.balanced_centroids(vectors, 4096))
    asked = vectors[::41]
    lists, distances = graph.nearest(asked, vector_search.COPIES)
    assert lists.shape == distances.shape == (len(asked), vector_search.COPIES)
    nearest = np.argmax(asked.astype(np.float32) @ graph.centroids.T, axis=1)
    assert np.mean(lists[:, 0] == nearest) > 0.95
