"""Vector searches against brute force, and page operators on small made-up pages."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import archives, pages, vectors
from playmart.session import new_folder


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(4)
    found = np.round(rng.standard_normal((700, 16)), 2)
    found[200:420] = found[3]  # many equal vectors
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [None] + [1.0] * 15), (9003, [float("nan")] * 16), (None, [1.0] * 16), (9050, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(found)] + odd
    return found, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def best(scores, ids, k):
    return [int(ids[j]) for j in np.lexsort((ids, -scores))[:k]]


def test_exact_search(embeddings):
    found, table = embeddings
    rows = vectors.with_vectors(table, "vec_id", F.col("embedding")).where(F.exists("vector", lambda x: x != 0))
    steps = rows.withColumn("vector", F.transform("vector", lambda x: F.round(x * 100)))
    got = vectors.search_tiles(steps.where("id % 50 = 0"), steps, lambda a, b: vectors.matrix(a, "vector") @ vectors.matrix(b, "vector").T,
                               5, query_rows=6, shard_rows=40, fan_in=3).toPandas().sort_values("rank")
    whole, ids = np.round(found * 100), np.arange(len(found))
    assert set(got["query_id"]) == set(range(0, 700, 50))
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        assert got[got["query_id"] == q]["vec_id"].tolist() == best(scores, ids, 5)


@pytest.mark.parametrize("codes", [False, True])
def test_top_lists_of_many_tiles(monkeypatch, codes):
    monkeypatch.setattr(vectors, "TILE_QUERIES", 3)
    monkeypatch.setattr(vectors, "TILE_ROWS", 7)
    rng = np.random.default_rng(8)
    found = rng.integers(-2, 3, (60, 4)).astype(float) + 0.5  # many ties
    ids = rng.permutation(60) * 10
    units = found / np.linalg.norm(found, axis=1, keepdims=True) if codes else found
    turned = units @ vectors.rotation(4)
    table = pa.table({"id": ids, "vector": found.tolist(), "fit": np.abs(turned).sum(axis=1) / 2,
                      "code": [bits.tobytes() for bits in np.packbits(turned > 0, axis=1)]})
    tile = vectors.cosine_tile(4, 9.0) if codes else lambda a, b: vectors.matrix(a, "vector") @ vectors.matrix(b, "vector").T
    got = vectors.best_of_tiles(table.slice(0, 11), table, tile, 4).to_pandas()
    for q in range(11):
        scores = units @ units[q]
        scores[q] = -np.inf
        mine = got[got["query_id"] == ids[q]]
        assert np.allclose(mine["score"], np.sort(scores)[::-1][:4])
        assert codes or mine["vec_id"].tolist() == best(scores, ids, 4)


def test_one_bit_search_finds_the_nearest(embeddings):
    found, table = embeddings
    rows = vectors.with_vectors(table, "vec_id", F.col("embedding"))
    got = vectors.nearest_by_cosine(rows.where("id % 50 = 0"), vectors.one_bit_index(rows), 5).toPandas()
    units, hits = found / np.linalg.norm(found, axis=1, keepdims=True), 0
    for q in range(0, 700, 50):
        scores = np.round(units @ units[q], 12)
        scores[q] = -np.inf
        mine = got[got["query_id"] == q].sort_values("rank")
        hits += len(set(mine["vec_id"]) & set(best(scores, np.arange(700), 5)))
        assert np.allclose(mine["score"], [units[i] @ units[q] for i in mine["vec_id"]], atol=1e-12)
    assert hits >= 0.9 * 5 * 14


def test_main_text_drops_what_a_site_repeats(spark):
    rows = [(i, f"http://site.example/{i}", f"<div>Welcome to our site</div><section><h2>T{i} &amp; more</h2><p>text\n {i} is <b>new</b></section>"
             "<nav><a>menu</a></nav><div class='user-comments'>bad</div><script>'<p>'</script>") for i in range(30)]
    odd = [(100, None, None), (101, "http://one.example/", "<p>only"), (102, "x", "")]
    got = {r.page_id: r.text for r in pages.main_text(
        spark.createDataFrame(rows + odd, "page_id long, url string, html string").withColumn("text", F.lit(1))).collect()}
    assert all(got[i] == f"T{i} & more\n\ntext {i} is new" for i in range(30))
    assert (got[100], got[101], got[102]) == ("", "only", "")


def test_main_text_drops_what_a_site_repeats_inside_its_articles(spark):
    page = "<body class='post-{0}'><article id='post-{0}'><h1>Title {0}</h1><p>Story {0}</p><p>Get our letter</p></article>"
    rows = [(i, f"http://site.example/{i}", page.format(i)) for i in range(12)]
    rows += [(100 + i, f"http://copies.example/{i}", f"<p>{i}</p><article><p>One story</p><p>everywhere</p></article>") for i in range(12)]
    rows += [(200 + i, f"http://small.example/{i}", page.format(i)) for i in range(2)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\n\nStory {i}" for i in range(12))
    assert all(got[100 + i] == f"{i}\n\nOne story\n\neverywhere" for i in range(12))
    assert all(got[200 + i] == f"Title {i}\n\nStory {i}\n\nGet our letter" for i in range(2))


def test_main_text_keeps_near_copies_headings_and_common_sentences(spark):
    pair = "<div><p>One long story.</p><p>It goes on for a while.</p><span>Read {} times</span></div>"
    recipe = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil {0} minutes</p></article>"
    rows = [(i, f"http://pair.example/{i}", pair.format(i)) for i in range(2)]
    rows += [(100 + i, f"http://food.example/{i}", recipe.format(i)) for i in range(12)]
    rows += [(1000 + i, f"http://large.example/{i}", f"<div>Welcome</div><section><p>Story {i}</p>{'<p>More soon.</p>' * (i % 8 == 0)}</section>") for i in range(800)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"One long story.\n\nIt goes on for a while.\n\nRead {i} times" for i in range(2))
    assert all(got[100 + i] == f"Dish {i}\n\nIngredients\n\n{i} eggs\n\nMethod\n\nBoil {i} minutes" for i in range(12))
    assert all(got[1000 + i] == f"Story {i}" + "\n\nMore soon." * (i % 8 == 0) for i in range(800))


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><article>{}</article></body>", "<div class='no-sidebar'><main>{}</main></div>",
    "<form><article>{}</article></form>", "<form><div>{}</div></form>", "<body class='has-sidebar'><div>{}</div>",
    "<main class='has-sidebar'>{}</main>", "<article class='no-comments'>{}</article>",
    "<article>{}</article><div class='comments'><article class='comment'>" + "a made-up comment " * 9 + "</article></div>"])
def test_names_around_a_whole_page_hide_nothing(page):
    blocks = pages.blocks_of(page.format("<p>The text of the page.</p><div class='sidebar'>links</div><p>Its end.</p>"))
    assert [b.text for b in blocks] == ["The text of the page.", "Its end."]


def test_archives_round_trip_through_the_index(spark):
    long = "<p>" + "ä" * 100
    rows = [(5, "http://a.example/x", long), (2, "http://b.example/y?z", long), (9, "http://a.example/x", long), (1, None, "short"),
            (3, "http://b.example/", "short"), (4, "http://b.example/", None), (None, "http://c.example/", long)]
    rows += [(100 + i, f"http://h{i % 7}.example/{i % 20}", f"page {i} " * 20) for i in range(200)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("length", F.lit("clash"))
    folder = new_folder(spark, "archives")
    directory = archives.archive_pages(table, folder, part_rows=40, block_rows=7)
    keys = table.select(archives.url_key(F.col("url")).alias("url_key")).distinct()
    got = archives.read_records(archives.find_captures(directory, folder, keys), folder).toPandas()
    assert len(got) == len(rows)
    sources = {i: (html or "").encode() for i, _, html in rows}
    for r in got.itertuples():
        source = sources[None if r.page_id != r.page_id else int(r.page_id)]
        again = r.page_id in (5, 9)
        assert (r.record_type, r.payload_bytes, r.payload_digest) == (
            "revisit" if again else "response", len(source), hashlib.sha256(source).hexdigest())
        assert (r.refers_to == 2 and r.payload is None) if again else r.payload == source
    one = spark.createDataFrame([("example,h3)/3",), ("example,missing)/",)], "url_key string")
    assert archives.find_captures(directory, folder, one).count() == sum(1 for i in range(200) if i % 7 == 3 and i % 20 == 3)


def test_archives_keep_large_ids(spark):
    rows = [(2**60 + i, "http://a.example/", "same text " * 20) for i in range(3)] + [(None, "http://a.example/", "x")]
    got = archives.archive_and_read_back(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.refers_to) for r in got if r.page_id) == [(2**60, None), (2**60 + 1, 2**60), (2**60 + 2, 2**60)]


def test_repeated_vectors_count_once(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in [0, 50, 50, 1, 1, 2, 2, 3]], "vec_id long, embedding array<double>")
    rows = vectors.with_vectors(table, "vec_id", F.col("embedding"))
    got = vectors.largest_inner_products(rows.where("id = 50"), rows, 3).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 3), (2, 2), (3, 1)]


def test_archives_of_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.archive_and_read_back(none).count() == 0
