"""Training-set preparation: labels, class weights, imputation, scaling, encoding, folds.

One median, mean and deviation per numeric feature reach the driver.  Categories, of
which there may be any number, stay in a table that rows are joined with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarisk.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from scholarisk.operators.ordering import with_position
from scholarisk.operators.reports import exact_quantiles

MISSING_CATEGORY = "missing"
_UNIT = float(1 << 53)


def training_rows(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Feature rows of students with a known outcome, labelled with it."""
    labels = outcomes.select("roll_no", F.col("dropped_out").cast("int").alias("label"))
    return features.join(labels, "roll_no")


def _scalar_maxima(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.max(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def dropout_propensity(features: DataFrame, base: float = 0.15) -> DataFrame:
    """Synthetic dropout propensity per feature row, clipped to [0.05, 0.95].

    Failures, low marks, delay and mark spread enter scaled by their largest
    value over all rows (at least 1).  A missing fee ratio counts as unpaid;
    any other missing term leaves the propensity null.
    """
    scaled = ["total_failed_attempts", "marks_below_40", "payment_delay_days", "std_all_marks"]
    maxima = _scalar_maxima(features, scaled)

    def norm(c: str) -> Column:
        m = maxima[c]
        return F.col(c) / F.lit(float(max(m, 1)) if m is not None else 1.0)

    fee_term = F.coalesce(1.0 - F.col("fee_paid_ratio"), F.lit(1.0))
    raw = (F.lit(base) + 0.3 * norm("total_failed_attempts")
           + 0.2 * (100.0 - F.col("attendance_percentage")) / 100.0 + 0.2 * fee_term
           + 0.15 * norm("marks_below_40") + 0.1 * norm("payment_delay_days")
           + 0.05 * norm("std_all_marks"))
    clipped = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.05)), F.lit(0.95)))
    return features.select("roll_no", "fee_paid_ratio", "payment_delay_days",
                           clipped.alias("propensity"))


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and the given values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def synthetic_labels(propensity: DataFrame, seed: int = 42) -> DataFrame:
    """A seeded 0/1 label per row, 1 with probability ``propensity`` (0 when null)."""
    u = uniform_draw(seed, "roll_no", "fee_paid_ratio", "payment_delay_days", "propensity")
    label = F.when(F.col("propensity").isNotNull() & (u < F.col("propensity")), 1).otherwise(0)
    return propensity.select("roll_no", "propensity", label.alias("label"))


def class_weights(rows: DataFrame) -> DataFrame:
    """Balanced weights: all rows / (labels present * rows of the label)."""
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("label_rows"))
    # One row per label value: the totals are tiny windows.
    every = Window.partitionBy(F.lit(0))
    return counts.select(
        "label", "label_rows",
        (F.sum("label_rows").over(every)
         / (F.count(F.lit(1)).over(every) * F.col("label_rows"))).alias("weight"))


def with_categories_filled(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias(c)
                         if c in CATEGORICAL_FEATURES else F.col(c) for c in rows.columns])


def impute_parameters(rows: DataFrame) -> DataFrame:
    """Median of each numeric feature (exact), 'missing' for each categorical one."""
    long = rows.unpivot("roll_no", list(NUMERIC_FEATURES), "feature", "value")
    values = long.select("feature", F.col("value").cast("double").alias("value"), "roll_no") \
        .filter(F.col("value").isNotNull())
    medians = (exact_quantiles(values, "feature", "value", "roll_no", quantiles=(0.5,))
               .select("feature", F.col("v").alias("fill_number")))
    spark = rows.sparkSession
    kinds = spark.createDataFrame(
        [(c, "numeric", None, i) for i, c in enumerate(NUMERIC_FEATURES)]
        + [(c, "categorical", MISSING_CATEGORY, len(NUMERIC_FEATURES) + i)
           for i, c in enumerate(CATEGORICAL_FEATURES)],
        "feature string, kind string, fill_text string, _order int")
    return (kinds.join(medians, "feature", "left")
            .select("feature", "kind", "fill_number", "fill_text", "_order")
            .orderBy("_order").drop("_order"))


def _imputed(rows: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    out = []
    for c in rows.columns:
        if c in NUMERIC_FEATURES:
            fill = medians.get(c)
            col = F.col(c).cast("double")
            out.append((F.coalesce(col, F.lit(fill)) if fill is not None else col).alias(c))
        elif c in CATEGORICAL_FEATURES:
            out.append(F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def standardize_parameters_from(imputed: DataFrame) -> dict[str, tuple[float, float]]:
    row = imputed.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(NUMERIC_FEATURES)],
                      *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(NUMERIC_FEATURES)]
                      ).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(NUMERIC_FEATURES)}


def vocabulary_table(rows: DataFrame) -> DataFrame:
    """Every category per categorical feature with its position and row count."""
    filled = with_categories_filled(rows.select(*CATEGORICAL_FEATURES))
    long = filled.unpivot([], list(CATEGORICAL_FEATURES), "feature", "category")
    counts = long.groupBy("feature", "category").agg(F.count(F.lit(1)).alias("rows"))
    placed = with_position(counts, [F.asc("feature"), F.asc("category")], "_place")
    starts = placed.groupBy("feature").agg(F.min("_place").alias("_start"))
    return placed.join(starts, "feature").select(
        "feature", "category", (F.col("_place") - F.col("_start")).cast("int").alias("position"), "rows")


def prepared_matrix(rows: DataFrame) -> DataFrame:
    """``roll_no, label, features``: imputed and scaled numbers, then one entry per category."""
    medians = {r["feature"]: r["fill_number"]
               for r in impute_parameters(rows).filter(F.col("kind") == "numeric").collect()}
    scaling = standardize_parameters_from(_imputed(rows, medians))
    parts = []
    for c in NUMERIC_FEATURES:
        mean, std = scaling[c]
        x = F.col(c).cast("double")
        if medians.get(c) is not None:
            x = F.coalesce(x, F.lit(float(medians[c])))
        if mean is not None:
            x = (x - F.lit(float(mean))) / F.lit(float(std or 1.0))
        parts.append(x)
    encoded = [F.array(*parts)]
    vocabulary = vocabulary_table(rows).checkpoint()
    sizes = {r["feature"]: r["n"] for r in vocabulary.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = with_categories_filled(rows)
    for c in CATEGORICAL_FEATURES:
        places = vocabulary.where(F.col("feature") == c).select(F.col("category").alias(f"_{c}"), F.col("position").alias(f"_{c}_at"))
        out = out.join(places, F.col(c) == F.col(f"_{c}"), "left")
        before = F.col(f"_{c}_at")
        encoded.append(F.concat(F.array_repeat(F.lit(0.0), before), F.array(F.lit(1.0)),
                                F.array_repeat(F.lit(0.0), F.lit(sizes.get(c, 1)) - 1 - before)))
    return out.select("roll_no", "label", F.concat(*encoded).alias("features"))


def standardize_parameters(rows: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each imputed numeric feature."""
    medians = {r["feature"]: r["fill_number"]
               for r in impute_parameters(rows).filter(F.col("kind") == "numeric").collect()}
    scaling = standardize_parameters_from(_imputed(rows, medians))
    return rows.sparkSession.createDataFrame(
        [(c, scaling[c][0], scaling[c][1]) for c in NUMERIC_FEATURES],
        "feature string, mean double, std double")


def with_folds(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign each row a fold in 0..k-1, balanced within each label.

    Rows are ordered within their label by a seeded hash of their values and
    dealt round-robin, so the assignment ignores row order and partitioning.
    """
    feature_cols = [c for c in rows.columns if c not in ("label",)]
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in feature_cols])
    keyed = rows.withColumn("_fold_key", key)
    ranked = with_position(keyed, [F.asc("label"), F.asc("_fold_key"), F.asc("roll_no")],
                           "_pos")
    starts = ranked.groupBy("label").agg(F.min("_pos").alias("_start"))
    # One row per label value: a bounded broadcast.
    return (ranked.join(F.broadcast(starts), "label")
            .withColumn("fold", ((F.col("_pos") - F.col("_start")) % k).cast("int"))
            .drop("_fold_key", "_pos", "_start"))
