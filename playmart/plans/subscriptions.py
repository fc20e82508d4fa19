"""Reports on how subscriptions end: warning signs before listeners cancel, and how long they stay paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import MS_PER_DAY, utc_date
from playmart.operators.partitioning import meet_whole_rows
from playmart.operators.sequence import neighbor_row
from playmart.session import scratch_root
from playmart.sources.tables import read_table

CANCELLED = "Cancellation Confirmation"
WEEKS = 8


def dates_between(first: Column, last: Column) -> Column:
    """All dates from the first to the last; none if the last is earlier."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def churn_warning_signs(log: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Per page and number of weeks before cancelling: mean visits of leavers, and of stayers in the same weeks.

    Each leaver's week is compared with the stayers' mean in exactly those seven days, so that seasons and outages hit
    both sides alike.  Listeners count only in weeks that start after they registered and inside the log.

    The log is reduced to one row for each listener, page and day before listeners are looked at as a whole.  Stayers are
    then counted once for each possible first day of a week, not once for each leaver, so the work grows with the number
    of days rather than with leavers times stayers.
    """
    scratch_root(log.sparkSession)
    daily = meet_whole_rows(log).distinct().groupBy("userId", "page", utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.min("registration").alias("registration"))
    listener = Window.partitionBy("userId")
    daily = daily.withColumns({
        "left_on": F.min(F.when(F.col("page") == CANCELLED, F.col("date"))).over(listener),
        "joined_on": utc_date(F.min("registration").over(listener).cast("long"))}).checkpoint()
    first_day = daily.agg(F.min("date")).first()[0]
    seen_from = F.greatest(F.lit(first_day).cast("date"), "joined_on")  # greatest() skips nulls

    listeners = daily.select("userId", "left_on", seen_from.alias("seen_from")).distinct()
    week = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("weeks_before")
    leavers = listeners.where("left_on IS NOT NULL").select("*", week).withColumn(
        "start", F.date_sub("left_on", F.col("weeks_before") * 7)).where(F.col("start") >= F.col("seen_from"))
    starts = leavers.groupBy("weeks_before", "start").agg(F.count(F.lit(1)).alias("leavers"))

    # One row for each first day of a week that some leaver has, or day on which stayers come into view.
    entries = listeners.where("left_on IS NULL").groupBy(F.col("seen_from").alias("start")).agg(F.count(F.lit(1)).alias("entered"))
    stayers = starts.select("start", F.lit(0).alias("entered")).distinct().unionByName(entries).groupBy("start").agg(
        F.sum("entered").alias("entered"))
    stayers = stayers.select("start", F.sum("entered").over(Window.orderBy("start")).alias("stayers"))
    visits = daily.where("left_on IS NULL").select("page", "date", "n", F.greatest(seen_from, F.date_sub("date", 6)).alias("from")).groupBy(
        "page", "date", "from").agg(F.sum("n").alias("n"))
    visits = visits.select("page", "n", F.explode(dates_between(F.col("from"), F.col("date"))).alias("start")).groupBy("page", "start").agg(
        F.sum("n").alias("stayer_visits"))

    before = F.floor((F.datediff("left_on", "date") - 1) / 7) + 1
    own = daily.where(F.col("date") < F.col("left_on")).withColumn("weeks_before", before.cast("int")).where(
        (F.col("weeks_before") <= weeks) & (F.date_sub("left_on", F.col("weeks_before") * 7) >= seen_from))
    own = own.groupBy("page", "weeks_before").agg(F.sum("n").alias("leaver_visits"))

    compared = daily.select("page").distinct().select("page", week).join(starts, "weeks_before").join(stayers, "start").join(
        visits, ["page", "start"], "left")
    mean = F.try_divide(F.coalesce("stayer_visits", F.lit(0)), F.col("stayers"))
    summed = compared.groupBy("page", "weeks_before").agg(
        F.sum("leavers").alias("leavers"), F.sum(mean * F.col("leavers")).alias("_total"),
        F.sum(F.when(F.col("stayers") > 0, F.col("leavers"))).alias("_with_stayers"))
    return summed.join(own, ["page", "weeks_before"], "left").select(
        "page", "weeks_before", "leavers", (F.coalesce("leaver_visits", F.lit(0)) / F.col("leavers")).alias("leavers_mean"),
        F.try_divide("_total", "_with_stayers").alias("stayers_mean"))


def paid_stretches(log: DataFrame) -> DataFrame:
    """Each unbroken stretch of paid use whose start is known: (userId, start, end), null ``end`` if it still runs.

    Rows of one listener and moment count as one, with the paid ones last.  Only moments at which a stretch can start or
    end are then followed in time, so a listener with a large share of the log has few rows left.
    """
    paid = F.col("level") == "paid"
    moments = log.groupBy("userId", "ts").agg(
        F.bool_or(paid).alias("paid"), F.bool_or(~paid).alias("other"),
        F.bool_or(paid & (F.col("page") == CANCELLED)).alias("cancelled"))
    moments = neighbor_row(moments, ["userId"], ["ts"], F.floor(F.col("ts") / MS_PER_DAY), F.struct("paid"), "_before")
    was_paid = F.col("_before.paid")
    turns = moments.select(
        "userId", "ts", F.when(F.col("paid") & (F.col("other") | ~was_paid), F.col("ts")).alias("start"),
        F.when(F.col("other") & was_paid, F.col("ts")).alias("stop"), F.when(F.col("cancelled"), F.col("ts")).alias("cancel"))
    turns = turns.where(F.coalesce("start", "stop", "cancel").isNotNull())
    in_time = Window.partitionBy("userId").orderBy("ts")
    end = F.least(F.min("stop").over(in_time.rowsBetween(1, Window.unboundedFollowing)),
                  F.min("cancel").over(in_time.rowsBetween(0, Window.unboundedFollowing)))
    return turns.select("userId", "start", end.alias("end")).where("start IS NOT NULL")


def subscription_survival(log: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of paid stretches by whole days, where stretches still running count until the log's end."""
    last = log.agg(F.max("ts")).scalar()
    days = F.floor((F.coalesce(F.col("end"), last) - F.col("start")) / MS_PER_DAY).cast("int")
    lengths = paid_stretches(log).groupBy(days.alias("days")).agg(
        F.count("end").alias("ended"), F.count(F.when(F.col("end").isNull(), 1)).alias("still_running"))
    # One row for each length from here on: as many as the log has days.
    at_risk = F.sum(F.col("ended") + F.col("still_running")).over(Window.orderBy(F.desc("days")))
    kept = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return lengths.withColumn("at_risk", at_risk).select("days", "at_risk", "ended", "still_running", kept.alias("survival"))


def churn_warning_signs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Warning signs in ``subscriber_log`` over the eight weeks before cancelling."""
    return churn_warning_signs(read_table(spark, folder, "subscriber_log"))


def subscription_survival_job(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of paid stretches in ``subscriber_log``."""
    return subscription_survival(read_table(spark, folder, "subscriber_log"))


CHURN_WARNING_SIGNS_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(epoch_ms(ts) AS DATE) AS d FROM subscriber_log),
u AS (SELECT userId, min(d) FILTER (page = 'Cancellation Confirmation') AS gone,
             CAST(epoch_ms(CAST(min(registration) AS BIGINT)) AS DATE) AS reg FROM r GROUP BY 1),
w AS (SELECT userId, k, gone - CAST(7 * k AS INTEGER) AS s FROM u, (SELECT unnest(range(1, 9)) AS k)
      WHERE gone IS NOT NULL AND gone - CAST(7 * k AS INTEGER) >= (SELECT min(d) FROM r) AND (reg IS NULL OR gone - CAST(7 * k AS INTEGER) >= reg)),
p AS (SELECT DISTINCT page FROM r),
st AS (SELECT s, count(userId) AS n FROM (SELECT DISTINCT s FROM w) LEFT JOIN u ON gone IS NULL AND (reg IS NULL OR reg <= s) GROUP BY 1),
sv AS (SELECT s, page, count(*) AS v FROM (SELECT DISTINCT s FROM w) JOIN r ON d BETWEEN s AND s + 6
       JOIN u ON u.userId = r.userId AND gone IS NULL AND (reg IS NULL OR reg <= s) GROUP BY 1, 2),
lv AS (SELECT k, page, count(*) AS v FROM w JOIN r ON r.userId = w.userId AND d BETWEEN s AND s + 6 GROUP BY 1, 2)
SELECT p.page, CAST(w.k AS INTEGER), count(*), coalesce(any_value(lv.v), 0) / count(*),
       avg(CASE WHEN st.n > 0 THEN coalesce(sv.v, 0) / st.n END)
FROM w CROSS JOIN p JOIN st ON st.s = w.s LEFT JOIN sv ON sv.s = w.s AND sv.page = p.page
LEFT JOIN lv ON lv.k = w.k AND lv.page = p.page GROUP BY 1, 2
"""

SUBSCRIPTION_SURVIVAL_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, level, page FROM subscriber_log),
o AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, level = 'paid', page) AS i FROM r),
x AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY i) AS p FROM o),
s AS (SELECT userId, i, ts FROM x WHERE level = 'paid' AND p <> 'paid'),
n AS (SELECT s.userId, s.i, s.ts, min(x.i) AS j FROM s LEFT JOIN x ON x.userId = s.userId AND x.i > s.i AND x.level <> 'paid' GROUP BY 1, 2, 3),
e AS (SELECT n.ts, least((SELECT min(ts) FROM x WHERE x.userId = n.userId AND x.i >= n.i AND (n.j IS NULL OR x.i < n.j)
                                                    AND page = 'Cancellation Confirmation'),
                         (SELECT ts FROM x WHERE x.userId = n.userId AND x.i = n.j)) AS t FROM n),
l AS (SELECT (coalesce(t, (SELECT max(ts) FROM r)) - ts) // 86400000 AS d, count(t) AS c, count(*) - count(t) AS q FROM e GROUP BY 1),
k AS (SELECT d, (SELECT sum(c + q) FROM l m WHERE m.d >= l.d) AS a, c, q FROM l)
SELECT CAST(d AS INTEGER), CAST(a AS BIGINT), c, q, (SELECT product(1 - c / a) FROM k m WHERE m.d <= k.d) FROM k
"""
