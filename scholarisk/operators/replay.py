"""Rescore students as of the end of each week, with only what was known by then.

Nothing is computed week by week.  Every fact is turned into the change that it makes to
a student's figures in the week in which it becomes known: a corrected attendance mark
takes the older one back, a new test moves the subject's mean, a payment counts once it is
due.  Running totals per student over these changes give all weeks in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarisk.config import PASS_MARK, RuleConfig
from scholarisk.functions.parsing import canonical_subject
from scholarisk.operators.cleaning import latest_mark_key, parse_attendance, unpack_latest_mark
from scholarisk.operators.rules import fee_standing, rule_risk

SUMS = {"_days": "long", "_present": "long", "_means": "double", "_subjects": "long", "_passed": "long", "_tests": "long",
        "total_fee": "long", "paid_fee": "long"}
LATEST = ("last_date", "payment_date")
ROWS_PER_TASK = 1_000_000


def shared_out(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Rows of equal keys together, in so many tasks that each gets about ``ROWS_PER_TASK``, however many there are."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK)), *keys)


def week_end(day: Column) -> Column:
    """The Sunday that ends the day's week."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def _changes(facts: DataFrame, **columns: Column) -> DataFrame:
    """``facts(roll_no, known)`` with the given changes; the other figures stay as they are."""
    kinds = {**SUMS, **dict.fromkeys(LATEST, "date")}
    return facts.select("roll_no", "known", *[columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])


def attendance_changes(marks: DataFrame) -> DataFrame:
    """Recorded and present days; a later mark of the same day replaces the earlier one."""
    parsed = shared_out(parse_attendance(marks), marks.count(), "roll_no", "day")
    known = parsed.where("day is not null").groupBy("roll_no", "day", week_end(F.to_date("recorded_at")).alias("known")).agg(
        unpack_latest_mark(F.max(latest_mark_key(F.col("recorded_at"), F.col("present"))))[0].alias("present"))
    before = F.lag("present").over(Window.partitionBy("roll_no", "day").orderBy("known"))
    return _changes(known.withColumn("_before", before), _days=F.col("_before").isNull().cast("long"),
                    _present=F.col("present") - F.coalesce("_before", F.lit(0)))


def _scored_weeks(tests: DataFrame) -> DataFrame:
    return tests.select("roll_no", canonical_subject("subject").alias("subject"), "score", week_end(F.col("taken_on")).alias("known"))


def test_changes(tests: DataFrame) -> DataFrame:
    """Sum and number of positive subject means, and subjects passed."""
    weekly = _scored_weeks(tests).groupBy("roll_no", "subject", "known").agg(F.sum("score").alias("sum"), F.count("score").alias("n"))
    order = Window.partitionBy("roll_no", "subject").orderBy("known")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    means = weekly.withColumn("mean", F.sum("sum").over(so_far) / F.sum("n").over(so_far)).withColumn(
        "old", F.coalesce(F.lag("mean").over(order), F.lit(0.0)))

    def moved(figure) -> Column:
        return figure(F.col("mean")) - figure(F.col("old"))

    return _changes(means, _means=moved(lambda m: F.greatest(m, F.lit(0.0))), _subjects=moved(lambda m: (m > 0).cast("long")),
                    _passed=moved(lambda m: (m >= PASS_MARK).cast("long")), _tests=F.col("n"))


def bill_changes(bills: DataFrame) -> DataFrame:
    """Bills count from their due date on, or from the start without one; payments from their date on."""
    start = F.lit("1970-01-01").cast("date")
    due = F.coalesce(week_end(F.col("last_date")), start)
    billed = _changes(bills.withColumn("known", due), total_fee=F.col("total_fee"), last_date=F.col("last_date"))
    paid = F.greatest(due, F.coalesce(week_end(F.col("payment_date")), start))
    return billed.unionByName(_changes(bills.withColumn("known", paid), paid_fee=F.col("paid_fee"), payment_date=F.col("payment_date")))


def early_warning_replay(roster: DataFrame, marks: DataFrame, tests: DataFrame, bills: DataFrame, outcomes: DataFrame,
                         cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Each roster student's rule risk at the end of every week with attendance, and the first warning.

    ``tests`` are usable class tests, which stand in for assessment scores; ``bills``
    are canonical.  A student is scored from the first week with a test on.
    """
    # One date for each week of the calendar and one row for each subject reach the driver.
    days = parse_attendance(marks).where("day is not null").select(week_end(F.col("day")).alias("as_of")).distinct()
    replays = sorted(r["as_of"] for r in days.collect())
    first_known = sorted(r["known"] for r in _scored_weeks(tests).groupBy("subject").agg(F.min("known").alias("known")).collect())
    subjects = {day: sum(known <= day for known in first_known) for day in replays}
    asked = F.array(*[F.struct(F.lit(day).alias("known"), F.lit(n).alias("_all")) for day, n in subjects.items()]).cast("array<struct<known:date,_all:int>>")

    changes = attendance_changes(marks).unionByName(test_changes(tests)).unionByName(bill_changes(bills))
    weekly = changes.groupBy("roll_no", "known").agg(*[F.sum(c).alias(c) for c in SUMS], *[F.max(c).alias(c) for c in LATEST])
    students = roster.select("roll_no", F.inline(asked))
    timeline = weekly.withColumn("_all", F.lit(None).cast("int")).unionByName(students, allowMissingColumns=True)
    # A student has at most one change and one score a week.
    timeline = shared_out(timeline, 2 * len(replays) * roster.count(), "roll_no")
    so_far = Window.partitionBy("roll_no").orderBy("known", F.col("_all").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    state = timeline.select("roll_no", F.col("known").alias("as_of"), "_all", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in SUMS],
                            *[F.max(c).over(so_far).alias(c) for c in LATEST]).where("_all is not null and _tests > 0")
    ratio, delay = fee_standing(F.col("as_of"))
    master = state.select(
        "as_of", "roll_no", F.coalesce(F.try_divide("_present", "_days"), F.lit(1.0)).alias("attendance_ratio"),
        F.coalesce(F.try_divide("_means", "_subjects"), F.lit(0.0)).alias("avg_all_marks"), F.lit(0).cast("long").alias("total_failed_attempts"),
        (F.col("_all") - F.col("_passed")).cast("int").alias("marks_below_40"), ratio.alias("fee_paid_ratio"), delay.alias("payment_delay_days"))
    warned = F.col("risk_tier") != "Low"
    earlier = Window.partitionBy("roll_no").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    known = outcomes.select(F.col("roll_no").alias("_roll"), "dropped_out")
    return rule_risk(master, cfg).withColumn("first_warning", warned & ~F.coalesce(F.max(warned).over(earlier), F.lit(False))).join(
        known, F.col("roll_no") == F.col("_roll"), "left").select("as_of", "roll_no", "risk_score", "risk_tier", "first_warning", "dropped_out")
