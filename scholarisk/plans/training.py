"""Model-path jobs: training set, preprocessing, candidates, calibration and scoring.

Training writes the labelled rows to the shared checkpoint folder, cross-validates
the candidates, calibrates the best and saves it.  A trained model is kept per data
folder for the life of the application, so scoring and inspection jobs reuse it
instead of training again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarisk.config import DEFAULT_AS_OF
from scholarisk.models import prepare, training
from scholarisk.models.candidates import CANDIDATES, MEMBERS, SEED, Candidate
from scholarisk.operators import scoring
from scholarisk.plans import inputs
from scholarisk.plans.model_features import model_feature_table_job
from scholarisk.session import scratch_path
from scholarisk.sources.files import write_csv_report
from scholarisk.sources.tables import read_table
from scholarisk.sources.validation import require_valid_uploads

_TRAINED: dict[tuple, dict] = {}


def training_rows_table(spark: SparkSession, base_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Labelled feature rows, written once to the shared folder and read back."""
    rows = prepare.training_rows(model_feature_table_job(spark, base_dir, as_of),
                                 read_table(spark, base_dir, "dropout_outcomes"))
    target = scratch_path(spark, "training-rows")
    rows.write.parquet(target)
    return spark.read.parquet(target)


def training_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of students with a known outcome, labelled with it."""
    return prepare.training_rows(model_feature_table_job(spark, base_dir),
                                 read_table(spark, base_dir, "dropout_outcomes"))


def dropout_propensity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic dropout propensity per feature row."""
    return prepare.dropout_propensity(model_feature_table_job(spark, base_dir))


def synthetic_labels_job(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded 0/1 labels drawn from the propensity, for training without outcomes."""
    return prepare.synthetic_labels(dropout_propensity_job(spark, base_dir), seed)


def class_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights of the training labels."""
    return prepare.class_weights(training_rows_job(spark, base_dir))


def impute_parameters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median or 'missing' fill value per feature."""
    return prepare.impute_parameters(training_rows_table(spark, base_dir))


def standardize_parameters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation per imputed numeric feature."""
    return prepare.standardize_parameters(training_rows_table(spark, base_dir))


def category_vocabulary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories and one-hot positions of the categorical features."""
    return prepare.vocabulary_table(training_rows_job(spark, base_dir))


def prepared_training_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed, scaled and encoded feature vector and label per training row."""
    return prepare.prepared_matrix(training_rows_table(spark, base_dir))


def stratified_folds_job(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Five label-balanced folds over the training rows."""
    return prepare.with_folds(training_rows_table(spark, base_dir), 5, seed).select(
        "roll_no", "label", "fold")


def _fit_job(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    rows = training_rows_table(spark, base_dir)
    model = training.fit_on_all(spark, training.labelled_sample(rows), scratch_path(spark, "fitted"), name)
    return training.with_scores(rows, probability=model.probability).select("roll_no", "label", "probability")


def fit_random_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted random forest probabilities on the training rows."""
    return _fit_job(spark, base_dir, "random_forest")


def fit_gradient_boosting_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted boosted-trees probabilities on the training rows."""
    return _fit_job(spark, base_dir, "gradient_boosting")


def fit_weighted_boosting_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-trees probabilities with dropouts up-weighted."""
    return _fit_job(spark, base_dir, "weighted_boosting")


def fit_kernel_svm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian-kernel SVM probabilities on the training rows."""
    return _fit_job(spark, base_dir, "svm")


def fit_soft_voting_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member and mean probabilities of the soft-voting candidate."""
    rows = training_rows_table(spark, base_dir)
    voting = training.fit_on_all(spark, training.labelled_sample(rows), scratch_path(spark, "fitted"), "voting")

    members = {name: Candidate(name, voting.prepared, m) for name, m in voting.model.members.items()}
    scored = training.with_scores(rows, **{name: m.probability for name, m in members.items()})
    mean = sum((F.col(c) for c in MEMBERS), F.lit(0.0)) / float(len(MEMBERS))
    return scored.select("roll_no", "label", *MEMBERS, mean.alias("probability"))


def fit_stacking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stacked logistic-regression probabilities on the training rows."""
    return _fit_job(spark, base_dir, "stacking")


def trained_model(spark: SparkSession, base_dir: str, candidates: tuple[str, ...] = CANDIDATES, **settings) -> dict:
    """Train and save the calibrated model, once per application, version of the inputs and settings."""
    key = (spark.sparkContext.applicationId, base_dir, candidates, repr(sorted(settings.items())),
           inputs.version(spark, base_dir, ("exam_marks", "fee_bills", "attendance_marks", "roster", "dropout_outcomes")))
    if key not in _TRAINED:
        rows = training_rows_table(spark, base_dir)
        folded = prepare.with_folds(rows, 5, SEED)
        sizes = {r["fold"]: r["n"] for r in folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
        sample = training.labelled_sample(folded)
        fits = training.fit_folds(spark, sample, scratch_path(spark, "fold-fits"), candidates, **settings)
        aucs = training.held_out_aucs(folded, fits)
        summary = training.summarize(aucs, candidates)
        best = next(r[0] for r in summary if r[4])
        model = training.calibrate(fits, best, sample)
        target = scratch_path(spark, "dropout-model")
        model.save(spark, target)
        _TRAINED[key] = {"summary": summary, "aucs": aucs, "sizes": sizes, "model": model, "model_dir": target, "rows": rows}
    return _TRAINED[key]


def train_dropout_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated AUC per candidate, the selected one calibrated and saved."""
    summary = trained_model(spark, base_dir)["summary"]
    return spark.createDataFrame(
        summary, "model_name string, folds int, mean_auc double, std_auc double, selected boolean")


def cross_validated_auc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out ROC-AUC per candidate and fold."""
    state = trained_model(spark, base_dir)
    return spark.createDataFrame(
        [(name, fold, state["sizes"].get(fold, 0), auc) for name, fold, auc in state["aucs"]],
        "model_name string, fold int, held_out_rows bigint, auc double")


def calibrate_isotonic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and calibrated probabilities of the selected candidate per training row.

    The raw probability comes from the candidate refitted on all rows.
    """
    state = trained_model(spark, base_dir)
    model = state["model"]
    refitted = training.fit_on_all(spark, training.labelled_sample(state["rows"]), scratch_path(spark, "fitted"), model.name)
    return training.with_scores(state["rows"], raw_probability=refitted.probability, calibrated_probability=model.probability).select(
        "roll_no", "label", "raw_probability", "calibrated_probability")


def save_and_load_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities before and after a save and a load in a fresh session."""
    state = trained_model(spark, base_dir)
    loaded = training.CalibratedModel.load(spark.newSession(), state["model_dir"])
    return training.with_scores(model_feature_table_job(spark, base_dir), before=state["model"].probability,
                                after=loaded.probability).select("roll_no", "before", "after")


def score_students_with_model_job(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                                  output_dir: str | None = None) -> DataFrame:
    """Score every student with marks using the saved model, write the risk report and return its rows."""
    require_valid_uploads(spark, base_dir)
    model = training.CalibratedModel.load(spark, model_dir or trained_model(spark, base_dir)["model_dir"])
    scored = training.with_scores(model_feature_table_job(spark, base_dir), dropout_probability=model.probability)
    names = inputs.roster(spark, base_dir).select("roll_no", "name")
    report = scoring.assemble_model_report(scored, names).checkpoint()
    write_csv_report(report, output_dir or scratch_path(spark, "risk-report"))
    return report
