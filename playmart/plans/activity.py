"""Listening-activity reports over the event log (``listen_log`` / ``staging_events``).

Distinct-listener counts are computed in two steps: first one row per
(group, listener) with map-side partial aggregation, then a count per group.
A listener holding a large share of the log is then just one row per group
after the first step instead of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.text import agent_family, state_of
from playmart.functions.time import file_date, monday_of, ms_to_timestamp, utc_date, weekday_sunday0
from playmart.operators.partitioning import join_per_key, meet_whole_rows
from playmart.operators.star import NEXT_SONG, song_plays
from playmart.sources.tables import listen_log


def known_user() -> Column:
    """A logged-in listener: userId neither null nor empty."""
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def _is_play() -> Column:
    return F.col("page") == NEXT_SONG


def _plays_and_listeners(rows: DataFrame, groups: list[Column], play: Column | None = None) -> DataFrame:
    """Per group: play_count (rows where ``play``) and listeners (distinct known userId)."""
    play = _is_play() if play is None else play
    per_user = rows.groupBy(*groups, F.when(known_user(), F.col("userId")).alias("_u")).agg(
        F.count(F.when(play, 1)).alias("_p"))
    keys = [c for c in per_user.columns if c not in ("_u", "_p")]
    return per_user.groupBy(*keys).agg(F.sum("_p").alias("play_count"), F.count("_u").alias("listeners"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day of ts: distinct known listeners active (any page) and song plays."""
    out = _plays_and_listeners(log, [utc_date("ts").alias("date")])
    return out.select("date", F.col("listeners").alias("active_users"), "play_count")


def plays_per_hour(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners by UTC hour of day."""
    plays = song_plays(log)
    out = _plays_and_listeners(plays, [F.hour(ms_to_timestamp("ts")).alias("hour")])
    return out.select("hour", "play_count", "listeners")


def plays_by_weekday(log: DataFrame) -> DataFrame:
    """Plays per weekday (Sunday = 0) of the UTC date and subscription level."""
    return song_plays(log).groupBy(
        weekday_sunday0(ms_to_timestamp("ts")).cast("int").alias("weekday"), F.col("level")
    ).agg(F.count(F.lit(1)).alias("play_count"))


def error_rate_by_page(log: DataFrame) -> DataFrame:
    """Requests, redirects (3xx), errors (4xx and above) and error rate per page."""
    s = F.col("status")
    out = log.groupBy("page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(s.between(300, 399), 1)).alias("redirects"),
        F.count(F.when(s >= 400, 1)).alias("errors"),
    )
    return out.withColumn("error_rate", F.col("errors") / F.col("requests"))


def logged_out_activity(log: DataFrame) -> DataFrame:
    """Rows and distinct sessions per auth state and page for visitors not logged in."""
    rows = log.where(~F.col("auth").eqNullSafe("Logged In"))
    per = rows.groupBy("auth", "page", "sessionId").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("auth", "page").agg(F.sum("_n").alias("requests"), F.count("sessionId").alias("sessions"))


def plays_by_state(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per state (text after the last ', ' of location)."""
    plays = song_plays(log).where(F.col("location").contains(", "))
    out = _plays_and_listeners(plays, [state_of("location").alias("state")])
    return out.select("state", "play_count", "listeners")


def top_songs_by_state(log: DataFrame, k: int = 3) -> DataFrame:
    """The k most played (song, artist) pairs in each state."""
    plays = song_plays(log).where(
        F.col("location").contains(", ") & F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = plays.groupBy(state_of("location").alias("state"), "song", "artist").agg(
        F.count(F.lit(1)).alias("play_count"))
    w = Window.partitionBy("state").orderBy(F.desc("play_count"), "song", "artist")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "state", "rank", "song", "artist", "play_count")


def user_agent_families(log: DataFrame) -> DataFrame:
    """Distinct listeners and plays per operating-system family of the browser string."""
    rows = log.where(F.col("userAgent").isNotNull())
    out = _plays_and_listeners(rows, [agent_family("userAgent").alias("family")])
    return out.select("family", "listeners", "play_count")


def user_listening_time(log: DataFrame) -> DataFrame:
    """Plays and seconds listened per whole-number user id and level."""
    uid = F.when(F.col("userId").rlike(r"^[+-]?[0-9]+$"), F.col("userId").try_cast("long"))
    plays = song_plays(log).select(uid.alias("user_id"), "level", "length").where(F.col("user_id").isNotNull())
    return plays.groupBy("user_id", "level").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listened_seconds"),
    )


def session_summary(log: DataFrame) -> DataFrame:
    """One row per logged-in (userId, sessionId): start, end, events, plays and seconds listened."""
    rows = log.where(known_user())
    out = rows.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("_s"),
        F.max("ts").alias("_e"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_is_play(), 1)).alias("play_count"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listened_seconds"),
    )
    return out.select("user_id", "session_id", ms_to_timestamp("_s").alias("session_start"),
                      ms_to_timestamp("_e").alias("session_end"), "events", "play_count", "listened_seconds")


def sessions_crossing_midnight(log: DataFrame) -> DataFrame:
    """Logged-in sessions whose rows fall on two or more UTC dates."""
    per_day = log.where(known_user()).groupBy(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"), utc_date("ts").alias("d")
    ).agg(F.count(F.lit(1)).alias("_n"))
    out = per_day.groupBy("user_id", "session_id").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"), F.count(F.lit(1)).cast("int").alias("days"))
    return out.where(F.col("days") >= 2)


def new_users_per_day(log: DataFrame) -> DataFrame:
    """Per UTC date, listeners whose earliest row falls on it."""
    first = log.where(known_user()).groupBy("userId").agg(F.min("ts").alias("_t"))
    return first.groupBy(utc_date("_t").alias("date")).agg(F.count(F.lit(1)).alias("new_users"))


def late_log_records(log: DataFrame) -> DataFrame:
    """Per daily file, records dated before the file's day and the largest delay in days."""
    delay = F.datediff(file_date("log_file"), utc_date("ts"))
    return log.where(delay > 0).groupBy("log_file").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max(delay).cast("int").alias("max_delay_days"))


def duplicate_log_records(log: DataFrame) -> DataFrame:
    """Per daily file: rows, distinct rows (all columns, nulls equal) and repeated rows."""
    groups = meet_whole_rows(log).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = groups.groupBy("log_file").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def favorite_artist_per_user(log: DataFrame) -> DataFrame:
    """Each listener's most played artist(s), all ties kept."""
    plays = song_plays(log).where(known_user() & F.col("artist").isNotNull())
    counts = plays.groupBy(F.col("userId").alias("user_id"), "artist").agg(F.count(F.lit(1)).alias("play_count"))
    best = counts.withColumn("_best", F.max("play_count").over(Window.partitionBy("user_id")))
    return best.where(F.col("play_count") == F.col("_best")).select("user_id", "artist", "play_count")


def repeat_listens(log: DataFrame) -> DataFrame:
    """Songs a listener played at least twice, with plays and distinct UTC days."""
    plays = song_plays(log).where(known_user() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    per_day = plays.groupBy(F.col("userId").alias("user_id"), "song", "artist", utc_date("ts").alias("d")).agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_day.groupBy("user_id", "song", "artist").agg(
        F.sum("_n").alias("plays"), F.count(F.lit(1)).alias("days"))
    return out.where(F.col("plays") >= 2)


def monthly_artist_rank(log: DataFrame, k: int = 10) -> DataFrame:
    """Each month's artists with dense rank up to k, with their dense rank in the previous month.

    Dense ranks are ranks of distinct play counts, so they are computed on the
    small table of distinct (month, count) values and joined back; no window
    sorts all artists of a month.
    """
    plays = song_plays(log).where(F.col("artist").isNotNull())
    counts = plays.groupBy(F.date_format(ms_to_timestamp("ts"), "yyyy-MM").alias("month"), "artist").agg(
        F.count(F.lit(1)).alias("play_count"))
    levels = counts.select("month", "play_count").distinct()
    levels = levels.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("play_count"))).cast("int"))
    ranked = counts.join(levels, ["month", "play_count"])
    nxt = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM")
    previous = ranked.select(nxt.alias("month"), "artist", F.col("rank").alias("previous_rank"))
    top = ranked.where(F.col("rank") <= k)
    return top.join(previous, ["month", "artist"], "left").select(
        "month", "artist", "play_count", "rank", "previous_rank")


def retention_by_registration_week(log: DataFrame) -> DataFrame:
    """Active cohort members per (registration week, activity week), weeks starting Monday (UTC)."""
    rows = log.where(known_user())
    cohorts = rows.where(F.col("registration").isNotNull()).groupBy("userId").agg(
        F.min("registration").alias("_r"))
    cohorts = cohorts.select("userId", monday_of(utc_date(F.col("_r").cast("long"))).alias("cohort_week"))
    weeks = rows.select("userId", monday_of(utc_date("ts")).alias("activity_week")).distinct()
    active = weeks.join(cohorts, "userId").groupBy("cohort_week", "activity_week").agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "activity_week", "active_users", "cohort_size")


def paid_conversions(log: DataFrame) -> DataFrame:
    """Listeners who went from free to paid: first free time, conversion time and plays before it."""
    rows = log.where(known_user()).select("userId", "level", "ts", "page")
    first_free = rows.where(F.col("level") == "free").groupBy("userId").agg(F.min("ts").alias("_ff"))
    converted = (
        join_per_key(rows.where(F.col("level") == "paid"), first_free, "userId", "ts")
        .where(F.col("ts") > F.col("_ff"))
        .groupBy("userId", "_ff")
        .agg(F.min("ts").alias("_cv"))
    )
    before = (
        join_per_key(rows.where(_is_play()), converted.select("userId", "_cv"), "userId", "ts")
        .groupBy("userId")
        .agg(F.count(F.when(F.col("ts") < F.col("_cv"), 1)).alias("plays_before"))
    )
    out = converted.join(before, "userId", "left")
    return out.select(
        F.col("userId").alias("user_id"),
        ms_to_timestamp("_ff").alias("first_free_at"),
        ms_to_timestamp("_cv").alias("converted_at"),
        F.coalesce(F.col("plays_before"), F.lit(0)).cast("long").alias("plays_before"),
    )


def peak_concurrent_sessions(log: DataFrame) -> DataFrame:
    """Logged-in sessions open during each UTC clock hour (span from first to last ts, inclusive)."""
    hour = 3_600_000
    spans = log.where(known_user()).groupBy("userId", "sessionId").agg(
        F.min("ts").alias("_s"), F.max("ts").alias("_e"))
    first = F.col("_s") - F.pmod(F.col("_s"), F.lit(hour))
    last = F.col("_e") - F.pmod(F.col("_e"), F.lit(hour))
    hours = spans.select(F.explode(F.sequence(first, last, F.lit(hour).cast("long"))).alias("_h"))
    return hours.groupBy("_h").agg(F.count(F.lit(1)).alias("open_sessions")).select(
        ms_to_timestamp("_h").alias("hour_start"), "open_sessions")


def late_play_report(log: DataFrame, delay_ms: int = 4 * 86_400_000) -> DataFrame:
    """Per daily file (files in name order): plays, and plays a stream would drop as later than ``delay_ms``.

    A play is dropped when its ts is more than ``delay_ms`` below the largest
    ts of all rows in earlier files.  The running maximum is taken over the
    small per-file table (one row per daily file), then joined back.
    """
    per_file = log.groupBy("log_file").agg(F.max("ts").alias("_m"))
    earlier = F.max("_m").over(Window.orderBy("log_file").rowsBetween(Window.unboundedPreceding, -1))
    seen = per_file.select(F.col("log_file").alias("_f"), earlier.alias("_seen"))
    plays = song_plays(log).select("log_file", "ts").join(seen, F.col("log_file") == F.col("_f"))
    late = F.col("_seen").isNotNull() & (F.col("ts") < F.col("_seen") - F.lit(delay_ms))
    return plays.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("plays"), F.count(F.when(late, 1)).alias("late_plays"),
        F.max(F.when(late, F.col("_seen") - F.col("ts"))).alias("max_lateness_ms"))


def plays_cube(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners by state, level and month, with all subtotals.

    ``totals`` names the columns that a row sums over, which are null there ('' for none); a null state outside
    them stands for listeners without one.  Plays are counted for each listener first, so the groupings read few rows.
    """
    names = ["state", "level", "month"]
    each = song_plays(log).groupBy(state_of("location").alias("state"), "level", F.date_format(utc_date("ts"), "yyyy-MM").alias("month"),
                                   "userId").agg(F.count(F.lit(1)).alias("n"))
    summed = F.concat_ws(",", *[F.when(F.grouping(c) == 1, F.lit(c)) for c in names])
    return each.cube(*names).agg(summed.alias("totals"), F.sum("n").alias("play_count"), F.count_distinct("userId").alias("listeners"))


# --- jobs over the source tables -------------------------------------------------------------


def _job(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(listen_log(spark, folder))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"{fn.__doc__.splitlines()[0]} Reads ``listen_log`` in ``folder``."
    return job


daily_active_users_job = _job(daily_active_users)
plays_per_hour_job = _job(plays_per_hour)
plays_by_weekday_job = _job(plays_by_weekday)
error_rate_by_page_job = _job(error_rate_by_page)
logged_out_activity_job = _job(logged_out_activity)
plays_by_state_job = _job(plays_by_state)
top_songs_by_state_job = _job(top_songs_by_state)
user_agent_families_job = _job(user_agent_families)
user_listening_time_job = _job(user_listening_time)
session_summary_job = _job(session_summary)
sessions_crossing_midnight_job = _job(sessions_crossing_midnight)
new_users_per_day_job = _job(new_users_per_day)
late_log_records_job = _job(late_log_records)
duplicate_log_records_job = _job(duplicate_log_records)
favorite_artist_per_user_job = _job(favorite_artist_per_user)
repeat_listens_job = _job(repeat_listens)
monthly_artist_rank_job = _job(monthly_artist_rank)
retention_by_registration_week_job = _job(retention_by_registration_week)
paid_conversions_job = _job(paid_conversions)
peak_concurrent_sessions_job = _job(peak_concurrent_sessions)
late_play_report_job = _job(late_play_report)
plays_cube_job = _job(plays_cube)


# --- equivalent SQL (DuckDB) over listen_log ---------------------------------------------------

_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_KNOWN = "userId IS NOT NULL AND userId <> ''"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS date, count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS play_count
FROM listen_log GROUP BY 1
"""

PLAYS_PER_HOUR_SQL = f"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS play_count,
       count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
"""

PLAYS_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday, level, count(*) AS play_count
FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2
"""

ERROR_RATE_BY_PAGE_SQL = """
SELECT page, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
       count(*) FILTER (WHERE status >= 400) AS errors,
       (count(*) FILTER (WHERE status >= 400))::DOUBLE / count(*) AS error_rate
FROM listen_log GROUP BY 1
"""

LOGGED_OUT_ACTIVITY_SQL = """
SELECT auth, page, count(*) AS requests, count(DISTINCT sessionId) AS sessions
FROM listen_log WHERE auth IS DISTINCT FROM 'Logged In' GROUP BY 1, 2
"""

_STATE = "regexp_extract(location, '^.*, (.*)$', 1)"

PLAYS_BY_STATE_SQL = f"""
SELECT {_STATE} AS state, count(*) AS play_count,
       count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS listeners
FROM listen_log WHERE page = 'NextSong' AND location LIKE '%, %' GROUP BY 1
"""

TOP_SONGS_BY_STATE_SQL = f"""
SELECT state, rank, song, artist, play_count FROM (
  SELECT state, song, artist, play_count,
         CAST(row_number() OVER (PARTITION BY state ORDER BY play_count DESC, song, artist) AS INTEGER) AS rank
  FROM (SELECT {_STATE} AS state, song, artist, count(*) AS play_count
        FROM listen_log
        WHERE page = 'NextSong' AND location LIKE '%, %' AND song IS NOT NULL AND artist IS NOT NULL
        GROUP BY 1, 2, 3))
WHERE rank <= 3
"""

USER_AGENT_FAMILIES_SQL = f"""
SELECT CASE WHEN userAgent LIKE '%iPhone%' OR userAgent LIKE '%iPad%' THEN 'iOS'
            WHEN userAgent LIKE '%Android%' THEN 'Android'
            WHEN userAgent LIKE '%Windows%' THEN 'Windows'
            WHEN userAgent LIKE '%Macintosh%' THEN 'Mac'
            WHEN userAgent LIKE '%Linux%' THEN 'Linux' ELSE 'Other' END AS family,
       count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS listeners,
       count(*) FILTER (WHERE page = 'NextSong') AS play_count
FROM listen_log WHERE userAgent IS NOT NULL GROUP BY 1
"""

USER_LISTENING_TIME_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, level, count(*) AS play_count,
       coalesce(sum(length), 0.0) AS listened_seconds
FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[+-]?[0-9]+') GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS play_count, coalesce(sum(length), 0.0) AS listened_seconds
FROM listen_log WHERE {_KNOWN} GROUP BY 1, 2
"""

SESSIONS_CROSSING_MIDNIGHT_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, min({_DAY}) AS first_date, max({_DAY}) AS last_date,
       CAST(count(DISTINCT {_DAY}) AS INTEGER) AS days
FROM listen_log WHERE {_KNOWN} GROUP BY 1, 2 HAVING count(DISTINCT {_DAY}) >= 2
"""

NEW_USERS_PER_DAY_SQL = f"""
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS date, count(*) AS new_users
FROM (SELECT userId, min(ts) AS t FROM listen_log WHERE {_KNOWN} GROUP BY 1) GROUP BY 1
"""

LATE_LOG_RECORDS_SQL = f"""
SELECT log_file, count(*) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT log_file,
             date_diff('day', {_DAY},
                       CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE)) AS delay
      FROM listen_log)
WHERE delay > 0 GROUP BY 1
"""

DUPLICATE_LOG_RECORDS_SQL = """
SELECT log_file, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT log_file, count(*) AS n FROM listen_log
      GROUP BY log_file, artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
               method, page, registration, sessionId, song, status, ts, userAgent, userId)
GROUP BY 1
"""

FAVORITE_ARTIST_PER_USER_SQL = f"""
SELECT user_id, artist, play_count FROM (
  SELECT userId AS user_id, artist, count(*) AS play_count,
         max(count(*)) OVER (PARTITION BY userId) AS best
  FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL AND {_KNOWN} GROUP BY 1, 2)
WHERE play_count = best
"""

REPEAT_LISTENS_SQL = f"""
SELECT userId AS user_id, song, artist, count(*) AS plays, count(DISTINCT {_DAY}) AS days
FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND {_KNOWN}
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

MONTHLY_ARTIST_RANK_SQL = """
WITH c AS (
  SELECT strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, artist, count(*) AS play_count
  FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY play_count DESC) AS INTEGER) AS rank FROM c)
SELECT cur.month, cur.artist, cur.play_count, cur.rank, prev.rank AS previous_rank
FROM r cur LEFT JOIN r prev
  ON prev.artist = cur.artist
 AND strftime(CAST(prev.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = cur.month
WHERE cur.rank <= 10
"""

RETENTION_BY_REGISTRATION_WEEK_SQL = f"""
WITH members AS (
  SELECT userId, CAST(date_trunc('week', CAST(make_timestamp(CAST(min(registration) AS BIGINT) * 1000) AS DATE))
                      AS DATE) AS cohort_week
  FROM listen_log WHERE {_KNOWN} AND registration IS NOT NULL GROUP BY 1),
activity AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', {_DAY}) AS DATE) AS activity_week
  FROM listen_log WHERE {_KNOWN})
SELECT m.cohort_week, a.activity_week, count(*) AS active_users,
       (SELECT count(*) FROM members m2 WHERE m2.cohort_week = m.cohort_week) AS cohort_size
FROM activity a JOIN members m USING (userId) GROUP BY 1, 2
"""

PAID_CONVERSIONS_SQL = f"""
WITH rows AS (SELECT userId, level, ts, page FROM listen_log WHERE {_KNOWN}),
ff AS (SELECT userId, min(ts) AS first_free FROM rows WHERE level = 'free' GROUP BY 1),
cv AS (SELECT r.userId, ff.first_free, min(r.ts) AS converted
       FROM rows r JOIN ff USING (userId) WHERE r.level = 'paid' AND r.ts > ff.first_free GROUP BY 1, 2)
SELECT cv.userId AS user_id, make_timestamp(cv.first_free * 1000) AS first_free_at,
       make_timestamp(cv.converted * 1000) AS converted_at,
       (SELECT count(*) FROM rows r WHERE r.userId = cv.userId AND r.page = 'NextSong' AND r.ts < cv.converted)
         AS plays_before
FROM cv
"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH spans AS (SELECT userId, sessionId, min(ts) AS s, max(ts) AS e FROM listen_log WHERE {_KNOWN} GROUP BY 1, 2)
SELECT make_timestamp(h * 1000) AS hour_start, count(*) AS open_sessions
FROM (SELECT unnest(range(s - s % 3600000, e - e % 3600000 + 1, 3600000)) AS h FROM spans) GROUP BY 1
"""

LATE_PLAY_REPORT_SQL = """
WITH f AS (SELECT log_file, max(ts) AS m FROM listen_log GROUP BY 1),
w AS (SELECT log_file, max(m) OVER (ORDER BY log_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM f)
SELECT l.log_file, count(*) AS plays,
       count(*) FILTER (WHERE w.seen IS NOT NULL AND l.ts < w.seen - 345600000) AS late_plays,
       max(CASE WHEN w.seen IS NOT NULL AND l.ts < w.seen - 345600000 THEN w.seen - l.ts END) AS max_lateness_ms
FROM listen_log l JOIN w USING (log_file) WHERE l.page = 'NextSong' GROUP BY 1
"""

PLAYS_CUBE_SQL = """
WITH p AS (SELECT CASE WHEN contains(location, ', ') THEN regexp_extract(location, '.*, (.*)$', 1) END AS state, level,
                  strftime(epoch_ms(ts), '%Y-%m') AS month, userId FROM listen_log WHERE page = 'NextSong')
SELECT state, level, month, concat_ws(',', CASE WHEN grouping(state) = 1 THEN 'state' END, CASE WHEN grouping(level) = 1 THEN 'level' END,
       CASE WHEN grouping(month) = 1 THEN 'month' END), count(*), count(DISTINCT userId)
FROM p GROUP BY CUBE (state, level, month)
"""
