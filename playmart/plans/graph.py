"""Graph reports over listening sessions: co-played songs, artist PageRank and artist communities.

Iterative algorithms run as DataFrame joins and aggregations per round; every
few rounds the current state is checkpointed to the shared checkpoint folder,
which cuts the growing lineage and survives lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.components import connected_components
from playmart.operators.keys import assign_ids
from playmart.operators.sequence import neighbor_row
from playmart.operators.star import song_plays
from playmart.plans.activity import known_user
from playmart.session import scratch_root
from playmart.sources.tables import listen_log
from playmart.functions.time import MS_PER_HOUR

PAIRS_PER_TASK = 4_000_000  # pairs of items counted in one task


def _session_plays(log: DataFrame) -> DataFrame:
    return song_plays(log).where(known_user() & F.col("artist").isNotNull())


def number_items(plays: DataFrame, names: list[str], min_sessions: int) -> tuple[DataFrame, DataFrame]:
    """Played items as numbers: (item, names, n) of all, and (session, item, n) of those in ``min_sessions`` sessions.

    Numbers rise with the names in binary order; ``n`` is an item's number of sessions.  Pairs of items are many
    more than plays, and as numbers they take a fraction of the room that titles and artist names take.
    """
    items = plays.select(F.struct("userId", "sessionId").alias("session"), *names).distinct()
    known = assign_ids(items.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).sort(*names), "item")
    frequent = known.where(F.col("n") >= min_sessions).select("item", "n", *names)
    return known, items.join(frequent, names).select("session", "item", "n")


def co_session_counts(items: DataFrame, min_sessions: int) -> DataFrame:
    """For pairs of items (a < b) in at least ``min_sessions`` common sessions: (a, b, co), co their number.

    ``items`` holds one row per (session, item), with the item's number of sessions ``n``.  Each item meets, as one
    list per session, the more frequent items beside it; pairs are formed and counted only after that shuffle.
    As the rarer item of a pair decides about its task, the most popular items do not fill one.
    """
    by_rarity = F.sort_array(F.collect_list(F.struct("n", F.col("item").cast("int").alias("item"))))
    sessions = items.groupBy("session").agg(by_rarity.alias("_all")).select(F.col("_all.item").alias("items")).checkpoint()
    size = F.size("items").cast("long")
    pairs = sessions.agg(F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0))).first()[0]
    parts = max(int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(pairs) // PAIRS_PER_TASK + 1)
    beside = sessions.select("items", F.posexplode("items").alias("at", "rarer")).where(F.col("at") + 1 < F.size("items")).select(
        "rarer", F.slice("items", F.col("at") + 2, F.size("items")).alias("others"))
    met = beside.repartition(parts, "rarer").select("rarer", F.explode("others").alias("other"))
    counts = met.groupBy("rarer", "other").agg(F.count(F.lit(1)).alias("co")).where(F.col("co") >= min_sessions)
    return counts.select(F.least("rarer", "other").cast("long").alias("a"), F.greatest("rarer", "other").cast("long").alias("b"), "co")


def similar_songs(log: DataFrame, k: int = 5, min_co: int = 2) -> DataFrame:
    """For each song, the k songs most often played in the same sessions, by cosine similarity of session sets."""
    # A song in fewer than min_co sessions cannot reach that count with any other, so it is left out of the pairs.
    songs, items = number_items(_session_plays(log).where(F.col("song").isNotNull()), ["song", "artist"], min_co)
    co = co_session_counts(items, min_co)
    scored = co.join(songs.select(F.col("item").alias("a"), F.col("n").alias("na")), "a").join(
        songs.select(F.col("item").alias("b"), F.col("n").alias("nb")), "b").withColumn(
        "similarity", F.col("co") / F.sqrt(F.col("na") * F.col("nb")))
    both = scored.select("similarity", "co", F.explode(F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("item"), F.col("a").alias("other")))).alias("_p")).select("_p.*", "similarity", "co")
    w = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    others = songs.select(F.col("item").alias("other"), F.col("song").alias("similar_song"), F.col("artist").alias("similar_artist"))
    return ranked.join(songs, "item").join(others, "other").select(
        "song", "artist", "rank", "similar_song", "similar_artist", "similarity", F.col("co").alias("co_sessions"))


def artist_transitions(plays: DataFrame, artist: str = "artist", bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Weighted edges (src, dst, w): how often a play of dst directly follows one of src in a session.

    Repeated rows need no removal: copies of a play stand side by side, and a play after one of the same artist
    is no edge.
    """
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    d = neighbor_row(plays.select("userId", "sessionId", "ts", "itemInSession", artist), ["userId", "sessionId"],
                     ["ts", "itemInSession", artist], bucket, F.struct(artist), "_next", direction="next")
    edges = d.where(F.col("_next").isNotNull() & (F.col(artist) != F.col(f"_next.{artist}")))
    return edges.groupBy(F.col(artist).alias("src"), F.col(f"_next.{artist}").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, rel_error: float = 1e-7,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; returns (node, rank) summing to 1.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst, w``.  Because the
    teleport and the dangling mass are both spread evenly, the ranks are the
    normalized solution of ``y = (1 - d) / N + d * A y`` (A the out-weight
    normalized edges), so a round reads the previous vector only once.  The
    vector is checkpointed every ``check_every`` rounds.  Every rank is at
    least (1 - d) / N of the total, so iteration stops once the vector moved
    (L1, relative to its total) less than ``rel_error * (1 - d) / N`` over
    those rounds; the remaining error per rank is then below ``rel_error``.
    Each round shrinks the movement by the damping factor at least; once rounding errors stop that, the
    vector cannot get more exact and iteration ends too.  At each check the vector is scaled so that its total
    solves the equation: an error of the total would shrink by the damping factor only, others do much faster.
    The static inputs are hash-partitioned by node so a round shuffles only
    the summed inflow.
    """
    spark = nodes.sparkSession
    scratch_root(spark)
    n_nodes = nodes.count()
    edges = edges.checkpoint()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_total"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_total")).alias("p")) \
        .repartition(parts, "src").checkpoint()
    base = (1.0 - damping) / n_nodes
    tol = rel_error * (1.0 - damping) / n_nodes
    ids = nodes.join(out_w, F.col("node") == F.col("src"), "left").select("node", F.col("_total").isNull().alias("_ends")) \
        .repartition(parts, "node").checkpoint()
    y = ids.select("node", F.lit(1.0 / n_nodes).alias("y")).checkpoint()
    last, moved_before = y, float("inf")
    for i in count(1):
        flow = y.join(norm, y.node == norm.src).groupBy("dst").agg(F.sum(F.col("y") * F.col("p")).alias("_in"))
        y = ids.join(flow, ids.node == flow.dst, "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("y"))
        if i % check_every == 0:
            y = y.checkpoint()
            moved = y.join(last.withColumnRenamed("y", "_prev"), "node").join(ids, "node").agg(
                F.sum(F.abs(F.col("y") - F.col("_prev"))), F.sum("y"), F.sum(F.when(F.col("_ends"), F.col("y")).otherwise(0.0))).first()
            if moved[0] <= tol * moved[1] or moved[0] >= moved_before:
                break
            moved_before = moved[0]
            scale = (1.0 - damping) / (moved[1] - damping * (moved[1] - moved[2]))
            last = y = y.select("node", (F.col("y") * scale).alias("y"))
    total = y.agg(F.sum("y")).scalar()
    return y.select("node", (F.col("y") / total).alias("rank"))


def artist_pagerank(log: DataFrame) -> DataFrame:
    """PageRank of artists over the graph of which artist is played right after which."""
    plays = _session_plays(log)
    artists = assign_ids(plays.select("artist").distinct(), "node")
    edges = artist_transitions(plays.join(artists, "artist"), "node")
    return pagerank(artists.select("node"), edges).join(artists, "node").select("artist", "rank")


def artist_communities(log: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Connected communities of artists sharing at least ``min_sessions`` sessions; named by the smallest artist."""
    artists, items = number_items(_session_plays(log), ["artist"], min_sessions)
    found = connected_components(artists.select(F.col("item").alias("node")), co_session_counts(items, min_sessions))
    names = artists.select(F.col("item").alias("label"), F.col("artist").alias("community"))
    return found.join(artists, F.col("node") == F.col("item")).join(names, "label").select("artist", "community")


def similar_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Co-played songs of ``listen_log``."""
    return similar_songs(listen_log(spark, folder))


def artist_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Artist PageRank over ``listen_log``."""
    return artist_pagerank(listen_log(spark, folder))


def artist_communities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Artist communities over ``listen_log``."""
    return artist_communities(listen_log(spark, folder))


SIMILAR_SONGS_SQL = """
WITH p AS (SELECT DISTINCT userId, sessionId, song, artist FROM listen_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
             AND userId IS NOT NULL AND userId <> ''),
n AS (SELECT song, artist, count(*) AS n FROM p GROUP BY 1, 2),
co AS (SELECT a.song, a.artist, b.song AS similar_song, b.artist AS similar_artist, count(*) AS co
       FROM p a JOIN p b ON a.userId = b.userId AND a.sessionId = b.sessionId
        AND (a.song <> b.song OR a.artist <> b.artist)
       GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2),
s AS (SELECT co.*, co.co / sqrt(na.n * nb.n) AS similarity
      FROM co JOIN n na ON na.song = co.song AND na.artist = co.artist
      JOIN n nb ON nb.song = co.similar_song AND nb.artist = co.similar_artist)
SELECT song, artist, rank, similar_song, similar_artist, similarity, co_sessions FROM (
  SELECT song, artist, CAST(row_number() OVER (PARTITION BY song, artist
           ORDER BY similarity DESC, similar_song, similar_artist) AS INTEGER) AS rank,
         similar_song, similar_artist, similarity, co AS co_sessions FROM s)
WHERE rank <= 5
"""
