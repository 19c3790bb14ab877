"""Report tables behind the dashboard views: charts, cohorts, trends and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarisk.config import PASS_MARK, RuleConfig
from scholarisk.functions.labels import tier_rank
from scholarisk.operators.ordering import with_position
from scholarisk.operators.rules import RULE_REPORT_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)


def format_report(report: DataFrame) -> DataFrame:
    """Rule report as display text: ratios to two places, percentages to one with '%'.

    Values are rounded half-even to the shown places before formatting.
    """
    def fixed(col, places: int, suffix: str = ""):
        text = F.format_string(f"%.{places}f", F.bround(col, places))
        return F.concat(text, F.lit(suffix)) if suffix else text

    return report.select(
        "roll_no", "name",
        fixed(F.col("risk_percentage"), 1, "%").alias("risk_percentage_text"),
        "risk_tier",
        fixed(F.col("risk_score"), 2).alias("risk_score_text"),
        fixed(F.col("attendance_ratio") * 100.0, 1, "%").alias("attendance_text"),
        fixed(F.col("avg_all_marks"), 1).alias("avg_marks_text"),
        fixed(F.col("fee_paid_ratio"), 2).alias("fee_ratio_text"),
        "total_failed_attempts", "recommendation")


def student_options(students: DataFrame) -> DataFrame:
    """Picker labels: roll number, a dash and the name."""
    return students.select(
        "roll_no", F.concat(F.col("roll_no").cast("string"), F.lit(" - "), F.col("name"))
        .alias("label"))


def student_detail(scored: DataFrame, roll_no: int | None = None) -> DataFrame:
    """The report row of one student (by default the smallest roll number); at most one row.

    The rank is the number of students ahead plus one, so nothing is sorted.
    """
    students = scored.withColumn("_key", F.bround("risk_score", 12)).checkpoint()
    if roll_no is None:
        roll_no = students.agg(F.min("roll_no")).first()[0]
    one = students.where(F.col("roll_no") == F.lit(roll_no).cast("long")).limit(1)
    found = one.select("_key").first()
    ahead = 0 if found is None else students.where(
        (F.col("_key") > found["_key"]) | ((F.col("_key") == found["_key"]) & (F.col("roll_no") < roll_no))).count()
    return one.withColumn("risk_rank", F.lit(ahead + 1).cast("int")).select(*RULE_REPORT_COLUMNS)


def fee_split(master: DataFrame) -> DataFrame:
    """Paid and unpaid shares of each student's fees, two rows per student."""
    return master.select(
        "roll_no",
        F.inline(F.array(
            F.struct(F.lit("Fee Paid").alias("status"), F.col("fee_paid_ratio").alias("ratio")),
            F.struct(F.lit("Fee Unpaid").alias("status"),
                     (1.0 - F.col("fee_paid_ratio")).alias("ratio")))))


def risk_profile(report: DataFrame) -> DataFrame:
    """The four rule factors of each student as rows, for a radar view."""
    factors = [("attendance", "att_factor"), ("assessment", "ass_factor"),
               ("fee", "fee_factor"), ("attempts", "attempts_factor")]
    return report.select("roll_no", F.inline(F.array(*[
        F.struct(F.lit(name).alias("factor"), F.col(col).alias("value"))
        for name, col in factors])))


def grade_spread(master: DataFrame, scores: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Each student's usable scores by subject, or their average against the pass mark.

    Students with at least two usable scores get a row per score; the others
    get their average and the pass-mark line.
    """
    students = master.select("roll_no", "avg_all_marks")
    counts = scores.groupBy("roll_no").agg(F.count(F.lit(1)).alias("_n"))
    many = counts.filter(F.col("_n") >= 2).select("roll_no")
    score_rows = (scores.join(many, "roll_no", "left_semi")
                  .join(students.select("roll_no"), "roll_no", "left_semi")
                  .select("roll_no", F.lit("score").alias("series"), "subject",
                          F.col("score").alias("value")))
    few = students.join(many, "roll_no", "left_anti")
    summary_rows = few.select("roll_no", F.inline(F.array(
        F.struct(F.lit("average").alias("series"), F.lit(None).cast("string").alias("subject"),
                 F.col("avg_all_marks").alias("value")),
        F.struct(F.lit("threshold").alias("series"), F.lit(None).cast("string").alias("subject"),
                 F.lit(cfg.pass_mark).alias("value")))))
    return score_rows.unionByName(summary_rows)


def exact_quantiles(values: DataFrame, group: str, value: str, tiebreak: str,
                    quantiles=QUARTILES) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``group``.

    The quantile q of n sorted values is interpolated at position q*(n-1).
    Rows are numbered in (group, value) order across the cluster, and only
    the rows at the needed positions are picked, so no group is gathered
    into one task.
    """
    ranked = with_position(values.select(group, value, tiebreak),
                           [F.asc(group), F.asc(value), F.asc(tiebreak)], "_pos")
    bounds = ranked.groupBy(group).agg(F.min("_pos").alias("_start"),
                                       F.count(F.lit(1)).alias("_n"))
    targets = bounds.select(group, "_start", "_n", F.explode(F.array(*[
        F.struct(F.lit(q).alias("q"), (F.lit(q) * (F.col("_n") - 1)).alias("h"))
        for q in quantiles])).alias("_t")).select(
        group, "_start", "_t.q", "_t.h",
        F.floor("_t.h").cast("long").alias("_lo"), F.ceil("_t.h").cast("long").alias("_hi"))
    picks = targets.select(group, "q", "h", "_lo", F.explode(F.array_distinct(
        F.array(F.col("_start") + F.col("_lo"), F.col("_start") + F.col("_hi")))).alias("_pos"))
    # One pick row per group and quantile end point: a bounded broadcast.
    hits = ranked.join(F.broadcast(picks), [group, "_pos"]).select(
        group, "q", "h", "_lo", F.col("_pos"), F.col(value))
    per_q = hits.groupBy(group, "q").agg(
        F.min_by(value, "_pos").alias("_x_lo"), F.max_by(value, "_pos").alias("_x_hi"),
        F.first("h").alias("h"), F.first("_lo").alias("_lo"))
    frac = F.col("h") - F.col("_lo")
    return per_q.select(group, "q",
                        (F.col("_x_lo") + frac * (F.col("_x_hi") - F.col("_x_lo"))).alias("v"))


def marks_by_tier(report: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Box-plot statistics of students' average marks per rule tier (marks > 0 only)."""
    marked = report.filter(F.col("avg_all_marks") > 0).select("risk_tier", "avg_all_marks",
                                                               "roll_no")
    stats = marked.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("students"),
                                            F.min("avg_all_marks").alias("min_mark"),
                                            F.max("avg_all_marks").alias("max_mark"))
    q = exact_quantiles(marked, "risk_tier", "avg_all_marks", "roll_no")
    wide = q.groupBy("risk_tier").agg(
        *[F.max(F.when(F.col("q") == qv, F.col("v"))).alias(name)
          for qv, name in zip(QUARTILES, ("q1", "median", "q3"))])
    return stats.join(wide, "risk_tier").select(
        "risk_tier", tier_rank("risk_tier").alias("tier_rank"), "students", "min_mark", "q1",
        "median", "q3", "max_mark", F.lit(cfg.pass_mark).alias("pass_mark"))


def cohort_risk_summary(scored_master: DataFrame) -> DataFrame:
    """Rule risk per (department, batch): students, tier counts, mean risk and attendance."""
    return (scored_master.groupBy("department", "batch")
            .agg(F.count(F.lit(1)).alias("students"),
                 F.count_if(F.col("risk_tier") == "Low").alias("low_count"),
                 F.count_if(F.col("risk_tier") == "Medium").alias("medium_count"),
                 F.count_if(F.col("risk_tier") == "High").alias("high_count"),
                 F.avg("risk_score").alias("mean_risk"),
                 F.avg("attendance_ratio").alias("mean_attendance"))
            .withColumn("high_share", F.col("high_count") / F.col("students")))


def attendance_trend(cells: DataFrame) -> DataFrame:
    """Running present days, days and ratio per student in date order.

    The window holds one student's cells, at most one per school day.
    """
    w = (Window.partitionBy("roll_no").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cells.select(
        "roll_no", "day", "present",
        F.sum("present").over(w).cast("long").alias("present_so_far"),
        F.count(F.lit(1)).over(w).alias("days_so_far")).withColumn(
        "running_ratio", F.col("present_so_far") / F.col("days_so_far"))


def subject_failure_rates(marks: DataFrame) -> DataFrame:
    """Per subject and exam: students and marks, mean mark and share below the pass mark."""
    return (marks.groupBy("subject", "exam")
            .agg(F.countDistinct(F.when(F.col("mark").isNotNull(), F.col("roll_no"))).alias("students"),
                 F.count("mark").alias("marks"),
                 F.avg("mark").alias("mean_mark"),
                 F.count_if(F.col("mark") < PASS_MARK).alias("below_40"))
            .withColumn("fail_share", F.try_divide(F.col("below_40"), F.col("marks"))))


def daily_attendance_rates(cells: DataFrame) -> DataFrame:
    """Institution-wide attendance per day: recorded students, present students, rate."""
    return (cells.groupBy("day")
            .agg(F.count(F.lit(1)).alias("students"),
                 F.sum("present").cast("long").alias("present"))
            .withColumn("rate", F.col("present") / F.col("students")))


def late_mark_audit(parsed: DataFrame) -> DataFrame:
    """Per school day: marks, marks entered on a later date, and the greatest lateness."""
    lateness = F.datediff(F.to_date("recorded_at"), F.col("day"))
    return (parsed.filter(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("mark_rows"),
                 F.count_if(lateness > 0).alias("late_rows"),
                 F.coalesce(F.max(F.when(lateness > 0, lateness)), F.lit(0)).cast("int")
                 .alias("max_days_late")))


def approx_mark_quantiles(marks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles and quartiles of marks per subject from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    with rank error about 1/accuracy of the count.
    """
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    agg = (marks.filter(F.col("mark").isNotNull()).groupBy("subject")
           .agg(F.count(F.lit(1)).alias("marks"),
                F.percentile_approx("mark", qs, accuracy).alias("_q")))
    return agg.select("subject", "marks", *[F.col("_q")[i].cast("double").alias(name)
                                            for i, name in enumerate(
                                                ["p10", "p25", "p50", "p75", "p90"])])


def approx_daily_attenders(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct present students per day (HyperLogLog++ sketches)."""
    return (cells.groupBy("day")
            .agg(F.approx_count_distinct(F.when(F.col("present") == 1, F.col("roll_no")), rsd)
                 .alias("present_students")))
