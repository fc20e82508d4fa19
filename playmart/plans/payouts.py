"""What each artist earns when every subscription goes to the artists that its listener played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.operators.partitioning import join_per_key
from playmart.operators.star import song_plays
from playmart.plans.activity import known_user
from playmart.sources.tables import listen_log, song_catalog


def artist_payouts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month and artist: listeners who paid for it, and its part of their subscriptions (one unit for each listener).

    A listener's unit is divided by paid plays, a play's part by the different artist ids of its song; plays without a
    catalog match go to the null artist.  Plays are first counted for each listener and song, and a very popular song's
    rows are dealt to many tasks before they meet the catalog.
    """
    played = song_plays(log.where(known_user() & (F.col("level") == "paid")).distinct()).groupBy(
        F.date_format(utc_date("ts"), "yyyy-MM").alias("month"), "userId", F.struct("song", "artist").alias("pair")).agg(F.count(F.lit(1)).alias("n"))
    played = played.withColumn("part", F.col("n") / F.sum("n").over(Window.partitionBy("month", "userId")))
    credited = catalog.where("title IS NOT NULL AND artist_name IS NOT NULL AND artist_id IS NOT NULL").groupBy(
        F.struct(F.col("title").alias("song"), F.col("artist_name").alias("artist")).alias("pair")).agg(F.collect_set("artist_id").alias("artists"))
    shared = join_per_key(played, credited, "pair", "userId", "left").select(
        "month", "userId", (F.col("part") / F.greatest(F.lit(1), F.size("artists"))).alias("part"), F.explode_outer("artists").alias("artist_id"))
    return shared.groupBy("month", "artist_id", "userId").agg(F.sum("part").alias("units")).groupBy("month", "artist_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("units").alias("units"))


def artist_payouts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payouts over ``listen_log``."""
    return artist_payouts(listen_log(spark, folder), song_catalog(spark, folder))


ARTIST_PAYOUTS_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS i, strftime(epoch_ms(ts), '%Y-%m') AS month
           FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND level = 'paid' AND userId <> '')),
w AS (SELECT i, 1 / count(*) OVER (PARTITION BY month, userId) AS part FROM p),
a AS (SELECT DISTINCT title, artist_name, artist_id FROM song_catalog WHERE artist_id IS NOT NULL),
m AS (SELECT p.month, p.userId, a.artist_id, w.part / count(*) OVER (PARTITION BY p.i) AS part
      FROM p JOIN w USING (i) LEFT JOIN a ON a.title = p.song AND a.artist_name = p.artist)
SELECT month, artist_id, count(DISTINCT userId), sum(part) FROM m GROUP BY 1, 2
"""
