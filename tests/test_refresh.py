"""Star tables kept up to date by deliveries: the same as a rebuild, whatever the order and however often."""

import pytest
from pyspark.sql import functions as F

from playmart.operators.star import star_tables
from playmart.plans.refresh import GrowingStar
from playmart.session import new_folder
from tests.fixtures import staging_events, staging_songs


def _rows(df):
    return sorted(map(repr, df.drop("sp_songplay_id").collect()))


def test_deliveries_in_any_order_equal_a_rebuild(spark):
    log = staging_events(spark).withColumn("log_file", F.concat(F.lit("day"), F.col("event_key") % 3)).drop("event_key")
    songs = staging_songs(spark).withColumn("song_file", F.coalesce("song_id", "artist_name"))
    repeated = songs.where("song_id = 'S1'").withColumn("song_file", F.lit("again"))
    catalog = songs.unionByName(repeated)
    star = GrowingStar(spark, new_folder(spark, "refresh"))
    star.add(log.where("log_file = 'day1'"), catalog.where("song_file = 'S1'"))
    first = {r.sp_songplay_id: r for r in star.table("songplays").collect()}
    star.add(log.where("log_file <> 'day2'"), catalog)
    bad = songs.limit(1).withColumn("title", F.lit(None).cast("string")).withColumn("song_id", F.lit("S9")).withColumn("song_file", F.lit("bad"))
    with pytest.raises(Exception, match="violates not_null"):
        star.add(log.where("log_file = 'day2'"), bad)
    star.add(log.where("log_file = 'day2'"), catalog)
    for name, want in star_tables(log, catalog, with_ids=False).items():
        assert _rows(star.table(name)) == _rows(want), name
    ids = {r.sp_songplay_id: r for r in star.table("songplays").collect()}
    assert len(ids) == star.table("songplays").count() and min(ids) >= 0
    assert all(ids[i] == row for i, row in first.items())
