"""What daily attendance says over time: runs of absence, odd days, effects of alerts, attenders of any span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLLOWED_DAYS = 28  # days before and after an alert that are compared
RUNNING_DAYS = 14  # days ahead of a day that it is held against
LEAST_DAYS = 7  # of these, how many must have attendance
SKETCH_BITS = 14  # log2 of the registers of a daily summary: about 1 % standard error


def absence_streaks(cells: DataFrame) -> DataFrame:
    """Each student's longest possible runs of absent school days.

    School days are the days with a cell of the student.  The days present so far
    number the runs, so one sort by student is enough.
    """
    so_far = Window.partitionBy("roll_no").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    marked = cells.select("roll_no", "day", "present", F.sum("present").over(so_far).alias("_run"),
                          F.max("day").over(Window.partitionBy("roll_no")).alias("_latest"))
    return marked.where("present = 0").groupBy("roll_no", "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days_absent"),
        (F.max("day") == F.max("_latest")).alias("ongoing")).drop("_run")


def attendance_outliers(cells: DataFrame, roster: DataFrame) -> DataFrame:
    """Days on which a class or the whole institution is further than twice the deviation from its running mean.

    Students count once per class and day before anything is compared, so the
    windows run over days, not over marks.
    """
    classes = ["department", "batch", "section"]
    known = roster.select(F.col("roll_no").alias("_roll"), *classes)
    daily = (cells.join(known, F.col("roll_no") == F.col("_roll"), "left")
             .groupBy(F.col("_roll").isNotNull().alias("_known"), *classes, "day")
             .agg(F.count(F.lit(1)).alias("students"), F.sum("present").alias("_present")))
    every = daily.groupBy("day").agg(F.sum("students").alias("students"), F.sum("_present").alias("_present")).select(
        F.lit("institution").alias("scope"), *[F.lit(None).cast("string").alias(c) for c in classes], "day", "students", "_present")
    rates = daily.where("_known").select(F.lit("class").alias("scope"), *classes, "day", "students", "_present").unionByName(every).withColumn(
        "rate", F.col("_present") / F.col("students"))
    before = Window.partitionBy("scope", *classes).orderBy(F.datediff("day", F.lit("1970-01-01"))).rangeBetween(-RUNNING_DAYS, -1)
    held = rates.withColumns({"running_mean": F.avg("rate").over(before), "deviation": F.stddev_pop("rate").over(before),
                              "_days": F.count("rate").over(before)})
    gap = F.round(F.abs(F.col("rate") - F.col("running_mean")), 9)
    return held.where((F.col("_days") >= LEAST_DAYS) & (gap > F.round(2 * F.col("deviation"), 9))).select(
        "scope", *classes, "day", "students", "rate", "running_mean", "deviation",
        F.when(F.col("rate") < F.col("running_mean"), "low").otherwise("high").alias("direction"))


def usable_tests(class_tests: DataFrame) -> DataFrame:
    """Class tests with a score; rows that repeat exactly count once."""
    return class_tests.select("roll_no", "subject", "score", "taken_on").distinct().where("score is not null and not isnan(score)")


def alert_followup(alerts: DataFrame, cells: DataFrame, tests: DataFrame) -> DataFrame:
    """Attendance and test scores in the four weeks before and after each alert.

    Days are joined to alerts by student and block of four weeks: a span reaches into
    two or three blocks, so a long history is not compared with every alert.
    """
    def block(day: Column) -> Column:
        return F.floor(F.datediff(day, F.lit("1970-01-01")) / FOLLOWED_DAYS)

    facts = cells.select("roll_no", "day", F.col("present").cast("double").alias("_present"), F.lit(None).cast("double").alias("_score")).unionByName(
        tests.select("roll_no", F.col("taken_on").alias("day"), F.lit(None).cast("double").alias("_present"), F.col("score").alias("_score")))
    facts = facts.select(F.col("roll_no").alias("_roll"), "day", "_present", "_score", block(F.col("day")).alias("_in"))
    sent = F.to_date("sent_at")
    asked = alerts.select("alert_id", "roll_no", sent.alias("_sent"), F.explode(F.sequence(
        block(F.date_sub(sent, FOLLOWED_DAYS)), block(F.date_add(sent, FOLLOWED_DAYS)))).alias("_block"))
    days = F.datediff("day", "_sent")
    near = asked.join(facts, (F.col("roll_no") == F.col("_roll")) & (F.col("_block") == F.col("_in"))).where(
        (F.abs(days) <= FOLLOWED_DAYS) & (days != 0)).withColumn("_after", days > 0)
    figures = {f"{name}_{when}": F.avg(F.when(F.col("_after") == after, F.col(value)))
               for name, value in (("attendance", "_present"), ("score", "_score")) for when, after in (("before", False), ("after", True))}
    found = near.groupBy(F.col("alert_id").alias("_alert")).agg(*[f.alias(name) for name, f in figures.items()])
    better = {f"{n}_improved": F.col(f"{n}_after") > F.col(f"{n}_before") + 1e-9 for n in ("attendance", "score")}
    either = F.when(F.coalesce("attendance_improved", "score_improved").isNotNull(),
                    F.coalesce("attendance_improved", F.lit(False)) | F.coalesce("score_improved", F.lit(False)))
    return alerts.join(found, F.col("alert_id") == F.col("_alert"), "left").select(
        "alert_id", "roll_no", "risk_tier", "sent_at", *figures).withColumns(better).withColumn("improved", either)


def daily_summaries(cells: DataFrame) -> DataFrame:
    """One mergeable summary of the students present for each school day."""
    return cells.groupBy("day").agg(F.hll_sketch_agg(F.when(F.col("present") == 1, F.col("roll_no")), SKETCH_BITS).alias("present"))


def attenders_of_spans(summaries: DataFrame) -> DataFrame:
    """Students who attended between any two weeks, about, from the daily summaries alone.

    For each first week, the later weeks are merged one after the other.
    """
    weeks = summaries.groupBy(F.to_date(F.date_trunc("week", "day")).alias("last_week")).agg(F.hll_union_agg("present").alias("_week"))
    starts = weeks.select(F.col("last_week").alias("first_week"))
    onward = Window.partitionBy("first_week").orderBy("last_week").rowsBetween(Window.unboundedPreceding, 0)
    # Pairs of weeks are the result itself; their number does not depend on the students.
    return starts.join(weeks, F.col("first_week") <= F.col("last_week")).select(
        "first_week", "last_week", F.hll_sketch_estimate(F.hll_union_agg("_week").over(onward)).alias("present_students"))
