"""Song-catalog quality and play-to-catalog matching reports.

Matching reports first collapse plays to one row per logged (song, artist)
pair with a play count, so the catalog join and the Unicode normalization
(an Arrow-batched Python helper, as Spark has no built-in NFC form) run once
per distinct pair rather than once per play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import loose_key
from playmart.functions.time import ms_to_second
from playmart.operators.star import song_plays
from playmart.sources.tables import listen_log, song_catalog

def _record_columns(catalog: DataFrame) -> list[str]:
    return [c for c in catalog.columns if c != "song_file"]


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids seen under two or more names or two or more locations ('' counts, null does not)."""
    rows = catalog.where(F.col("artist_id").isNotNull())
    per = rows.groupBy("artist_id").agg(
        F.array_sort(F.collect_set("artist_name")).alias("names"),
        F.countDistinct("artist_location").alias("location_count"),
    )
    out = per.withColumn("name_count", F.size("names").cast("long"))
    return out.where((F.col("name_count") >= 2) | (F.col("location_count") >= 2)).select(
        "artist_id", "name_count", "location_count", "names")


def duplicate_catalog_records(catalog: DataFrame) -> DataFrame:
    """Groups of catalog records identical in every column but the file they came in."""
    groups = catalog.groupBy(*_record_columns(catalog)).agg(
        F.min("song_file").alias("first_file"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("first_file", "copies", "song_id", "title")


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Nine counts of missing, unknown and repeated values; all nine rows always appear."""
    c = F.col
    totals = catalog.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(c("song_id").isNull(), 1)).alias("no_song_id"),
        F.count(F.when(c("artist_id").isNull(), 1)).alias("no_artist_id"),
        F.count(F.when(c("title").isNull(), 1)).alias("no_title"),
        F.count(F.when(c("year").isNull() | (c("year") == 0), 1)).alias("year_unknown"),
        F.count(F.when(c("artist_latitude").isNull() | c("artist_longitude").isNull(), 1)).alias("no_coordinates"),
        F.count(F.when(c("artist_location").isNull() | (c("artist_location") == ""), 1)).alias("no_location"),
    )
    distinct_rows = catalog.select(*_record_columns(catalog)).distinct().agg(F.count(F.lit(1))).scalar()
    versions = catalog.where(c("song_id").isNotNull()).select("song_id", "title", "artist_id", "year",
                                                              "duration").distinct()
    conflicts = versions.groupBy("song_id").agg(F.count(F.lit(1)).alias("v")).where(c("v") > 1).agg(
        F.count(F.lit(1))).scalar()
    # The two other counts enter as scalar subqueries, each computed once.
    one = totals.withColumn("d", distinct_rows).withColumn("conflicting_song_ids", conflicts)
    measures = ["records", "no_song_id", "no_artist_id", "no_title", "year_unknown", "no_coordinates",
                "no_location", "repeated_records", "conflicting_song_ids"]
    one = one.withColumn("repeated_records", c("records") - c("d"))
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), c(m).cast("long").alias("value")) for m in measures])
    return one.select(F.inline(stacked))


def _play_pairs(log: DataFrame) -> DataFrame:
    """Plays collapsed to (song, artist, plays), repeats counted."""
    return song_plays(log).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))


def _catalog_pairs(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("title"), F.col("artist_name")).where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull()).distinct()


def _normalized(pairs: DataFrame, song: str, artist: str) -> DataFrame:
    return pairs.withColumn("_ns", loose_key(F.col(song))).withColumn("_na", loose_key(F.col(artist)))


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Logged (song, artist) pairs with no exact catalog match, their plays and whether a loose match exists."""
    pairs = _play_pairs(log)
    cat = _catalog_pairs(catalog)
    unmatched = pairs.join(cat, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")),
                           "left_anti")
    loose_cat = _normalized(cat, "title", "artist_name").select(
        F.col("_ns").alias("_cs"), F.col("_na").alias("_ca")).distinct()
    probe = _normalized(unmatched, "song", "artist")
    hits = probe.join(loose_cat, (F.col("_ns") == F.col("_cs")) & (F.col("_na") == F.col("_ca")), "left_semi")
    marked = probe.join(
        hits.select(F.col("song").alias("_hs"), F.col("artist").alias("_ha")).withColumn("_hit", F.lit(True)),
        F.col("song").eqNullSafe(F.col("_hs")) & F.col("artist").eqNullSafe(F.col("_ha")), "left")
    return marked.select("song", "artist", F.col("plays").alias("play_count"),
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("near_match"))


def ambiguous_play_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Logged (song, artist) pairs matching two or more catalog records, and the fact rows they cause."""
    cat = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).groupBy(
        "title", "artist_name").agg(F.count(F.lit(1)).alias("matching_records"),
                                     F.countDistinct("song_id").alias("distinct_song_ids"))
    cat = cat.where(F.col("matching_records") >= 2)
    pairs = _play_pairs(log)
    j = pairs.join(cat, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")))
    return j.select("song", "artist", "matching_records", "distinct_song_ids", "plays",
                    (F.col("plays") * F.col("matching_records")).alias("fact_rows"))


def normalized_song_match(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play paired with each catalog record matching after normalization, flagged when also exact.

    Normalized keys are computed for distinct logged pairs and distinct
    catalog pairs only; the pair-level match table is then joined back to the
    plays on their exact (song, artist).
    """
    plays = song_plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    pairs = _normalized(plays.select("song", "artist").distinct(), "song", "artist")
    cat_pairs = _normalized(_catalog_pairs(catalog), "title", "artist_name")
    records = catalog.select("title", "artist_name", "song_id", "artist_id").join(
        cat_pairs, ["title", "artist_name"])
    matches = pairs.join(records, ["_ns", "_na"]).select(
        F.col("song").alias("_s"), F.col("artist").alias("_a"), "song_id", "artist_id",
        ((F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))).alias("exact"))
    j = plays.join(matches, (F.col("song") == F.col("_s")) & (F.col("artist") == F.col("_a")))
    return j.select(ms_to_second("ts").alias("start_time"), F.col("userId").alias("user_id"),
                    F.col("sessionId").alias("session_id"), "song_id", "artist_id", "exact")


def play_length_vs_duration(log: DataFrame, catalog: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Song ids whose matched plays have a null length or one more than ``tolerance`` seconds off."""
    plays = song_plays(log).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    cat = catalog.select("title", "artist_name", "song_id", "duration")
    j = plays.join(cat, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")))
    bad = F.col("length").isNull() | (F.abs(F.col("length") - F.col("duration")) > F.lit(tolerance))
    out = j.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.sum("n").alias("pairs"), F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("mismatched_pairs"))
    return out.where(F.col("mismatched_pairs") > 0)


# --- jobs over the source tables -------------------------------------------------------------


def artist_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Artist id variants in ``song_catalog``."""
    return artist_name_variants(song_catalog(spark, folder))


def duplicate_catalog_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records stored in several files, in ``song_catalog``."""
    return duplicate_catalog_records(song_catalog(spark, folder))


def catalog_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog quality counts over ``song_catalog``."""
    return catalog_quality_report(song_catalog(spark, folder))


def unmatched_plays_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched plays of ``listen_log`` against ``song_catalog``."""
    return unmatched_plays(listen_log(spark, folder), song_catalog(spark, folder))


def ambiguous_play_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ``listen_log`` matching several ``song_catalog`` records."""
    return ambiguous_play_matches(listen_log(spark, folder), song_catalog(spark, folder))


def normalized_song_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loose play-to-catalog matches of ``listen_log`` against ``song_catalog``."""
    return normalized_song_match(listen_log(spark, folder), song_catalog(spark, folder))


def play_length_vs_duration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Play lengths against catalog durations."""
    return play_length_vs_duration(listen_log(spark, folder), song_catalog(spark, folder))


# --- equivalent SQL (DuckDB) over the source tables ----------------------------------------------

ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, count(DISTINCT artist_name) AS name_count, count(DISTINCT artist_location) AS location_count,
       list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS names
FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT artist_name) >= 2 OR count(DISTINCT artist_location) >= 2
"""

DUPLICATE_CATALOG_RECORDS_SQL = """
SELECT min(song_file) AS first_file, count(*) AS copies, song_id, title FROM song_catalog
GROUP BY num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title,
         duration, year
HAVING count(*) >= 2
"""

CATALOG_QUALITY_REPORT_SQL = """
WITH c AS (SELECT * FROM song_catalog),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT num_songs, artist_id, artist_latitude, artist_longitude,
        artist_location, artist_name, song_id, title, duration, year FROM c)),
v AS (SELECT count(*) AS n FROM (SELECT song_id FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
        FROM c WHERE song_id IS NOT NULL) GROUP BY 1 HAVING count(*) > 1))
SELECT 'records' AS measure, count(*) AS value FROM c
UNION ALL SELECT 'no_song_id', count(*) FILTER (WHERE song_id IS NULL) FROM c
UNION ALL SELECT 'no_artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM c
UNION ALL SELECT 'no_title', count(*) FILTER (WHERE title IS NULL) FROM c
UNION ALL SELECT 'year_unknown', count(*) FILTER (WHERE year IS NULL OR year = 0) FROM c
UNION ALL SELECT 'no_coordinates', count(*) FILTER (WHERE artist_latitude IS NULL OR artist_longitude IS NULL) FROM c
UNION ALL SELECT 'no_location', count(*) FILTER (WHERE artist_location IS NULL OR artist_location = '') FROM c
UNION ALL SELECT 'repeated_records', (SELECT count(*) FROM c) - (SELECT n FROM d)
UNION ALL SELECT 'conflicting_song_ids', (SELECT n FROM v)
"""

_NORM = "lower(regexp_replace(nfc_normalize({x}), '^\\s+|\\s+$', '', 'g'))"

UNMATCHED_PLAYS_SQL = f"""
WITH p AS (SELECT song, artist, count(*) AS play_count FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)),
n AS (SELECT DISTINCT {_NORM.format(x="title")} AS t, {_NORM.format(x="artist_name")} AS a FROM song_catalog
      WHERE title IS NOT NULL AND artist_name IS NOT NULL)
SELECT song, artist, play_count,
       coalesce(song IS NOT NULL AND artist IS NOT NULL AND EXISTS (
         SELECT 1 FROM n WHERE n.t = {_NORM.format(x="u.song")} AND n.a = {_NORM.format(x="u.artist")}), false)
         AS near_match
FROM u
"""

AMBIGUOUS_PLAY_MATCHES_SQL = """
WITH p AS (SELECT song, artist, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2),
c AS (SELECT title, artist_name, count(*) AS matching_records, count(DISTINCT song_id) AS distinct_song_ids
      FROM song_catalog GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.song, p.artist, c.matching_records, c.distinct_song_ids, p.plays, p.plays * c.matching_records AS fact_rows
FROM p JOIN c ON p.song = c.title AND p.artist = c.artist_name
"""

NORMALIZED_SONG_MATCH_SQL = f"""
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.sessionId AS session_id,
       c.song_id, c.artist_id, (p.song = c.title AND p.artist = c.artist_name) AS exact
FROM listen_log p JOIN song_catalog c
  ON {_NORM.format(x="p.song")} = {_NORM.format(x="c.title")}
 AND {_NORM.format(x="p.artist")} = {_NORM.format(x="c.artist_name")}
WHERE p.page = 'NextSong'
"""

PLAY_LENGTH_VS_DURATION_SQL = """
SELECT c.song_id, count(*) AS pairs,
       count(*) FILTER (WHERE p.length IS NULL OR abs(p.length - c.duration) > 0.5) AS mismatched_pairs
FROM listen_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.page = 'NextSong' AND c.song_id IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE p.length IS NULL OR abs(p.length - c.duration) > 0.5) > 0
"""
