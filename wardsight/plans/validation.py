"""Apply, validate, calibrate and explain pretrained classifiers."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    when,
)

from wardsight.functions.clinical import death_label, hours_between
from wardsight.functions.text import tokenize_for_counting
from wardsight.operators import cohort, evaluation, sampling
from wardsight.operators.calibration import calibrate
from wardsight.operators.frames import create_local_df
from wardsight.operators.ranking import running_sums_by_key, top_n_per_group
from wardsight.operators.skew import lookup_join, apply_per_group
from wardsight.operators.topic_model import mean_features, topic_sums
from wardsight.plans.shared import (
    load_baseline_examples,
    load_linked_notes,
    load_risk_model,
)
from wardsight.plans.topic_features import topic_sums_by_horizon
from wardsight.sources.scratch import checkpoint, materialise
from wardsight.sources.tables import SourceLike, Tables

# Weights of the baseline classifier, used unless the caller supplies others.
DEFAULT_BASELINE_WEIGHTS = MappingProxyType(
    {"sapsii": 0.75, "age_years": 0.0625, "gender_code": -0.125}
)
VALIDATION_HORIZONS = (12, 24, 48, 72)
N_EXPLANATION_TERMS = 5

Weights = Mapping[str, float]


def baseline_margin_scores(
    spark: SparkSession, source: SourceLike, weights: Weights = DEFAULT_BASELINE_WEIGHTS
) -> DataFrame:
    """Score the whole adult cohort and rank it by risk. Equal scores share a rank."""
    scored = checkpoint(
        _score_adults(spark, source, weights).select("subject_id", "label", "score")
    )
    return evaluation.rank_by_risk(scored)


def baseline_auroc(
    spark: SparkSession, source: SourceLike, weights: Weights = DEFAULT_BASELINE_WEIGHTS
) -> DataFrame:
    """Compute the exact AUROC of a classifier and of each of its features individually."""
    predictors = ["score", *cohort.BASELINE_FEATURES]
    unpivoted = _score_adults(spark, source, weights).unpivot(
        "label", predictors, "predictor", "value"
    )
    aurocs = evaluation.auroc(
        unpivoted.withColumnRenamed("value", "score"), ["predictor"]
    )
    return _include_empty_groups(
        create_local_df(spark, zip(predictors), "predictor string"), aurocs
    )


def roc_curve(
    spark: SparkSession, source: SourceLike, weights: Weights = DEFAULT_BASELINE_WEIGHTS
) -> DataFrame:
    """Compute a classifier's sensitivity, false positive rate and precision at every threshold."""
    return evaluation.roc_points(_score_adults(spark, source, weights))


def auroc_by_subgroup(
    spark: SparkSession, source: SourceLike, weights: Weights = DEFAULT_BASELINE_WEIGHTS
) -> DataFrame:
    """Compute a classifier's AUROC for each combination of gender and age decade."""
    scored = _score_adults(spark, source, weights).withColumn(
        "age_decade", expr("int(age_years div 10 * 10)")
    )
    return evaluation.auroc(scored, ["gender_code", "age_decade"])


def auroc_bootstrap_interval(
    spark: SparkSession,
    source: SourceLike,
    weights: Weights = DEFAULT_BASELINE_WEIGHTS,
    n_resamples: int = evaluation.BOOTSTRAP_RESAMPLES,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for a classifier's AUROC by resampling patients."""
    return evaluation.bootstrap_auroc(
        _score_adults(spark, source, weights), n_resamples, seed
    )


def risk_calibration(
    spark: SparkSession, source: SourceLike, weights: Weights = DEFAULT_BASELINE_WEIGHTS
) -> DataFrame:
    """Calibrate a classifier's margins to mortality probabilities, and report observed deaths at each margin."""
    return calibrate(_score_adults(spark, source, weights))


def notes_auroc_by_horizon(
    spark: SparkSession,
    source: SourceLike,
    coefficients: Sequence[float] | None = None,
    horizons: Sequence[int] = VALIDATION_HORIZONS,
) -> DataFrame:
    """Validate another site's notes model by computing its mortality AUROC at each horizon."""
    tables = Tables(spark, source)
    sums = topic_sums_by_horizon(
        tables, load_risk_model(tables, coefficients), horizons
    )
    labelled = sums.join(cohort.label_admissions(tables.admissions), "hadm_id")

    # Checkpoint because the scores become shuffle keys: a retried task must not re-sum them in a different order.
    scored = checkpoint(
        labelled.selectExpr("horizon_hours", "label", "sums[0] / n_notes AS score")
    )
    aurocs = evaluation.auroc(scored, ["horizon_hours"])
    return _include_empty_groups(
        create_local_df(spark, zip(sorted(set(horizons))), "horizon_hours int"), aurocs
    )


def risk_alarm_backtest(
    spark: SparkSession,
    source: SourceLike,
    coefficients: Sequence[float] | None = None,
    threshold: float = 0.0,
) -> DataFrame:
    """Backtest a stored notes model on historical first stays, reporting which it would flag and how early.

    A note becomes available at the later of its ``storetime`` and ICU admission, and is included if that is
    before the stay ends. The risk is the running mean score of the available notes, and the alarm fires when
    it first exceeds the threshold. ``lead_hours`` is the time from the alarm to a death in that admission.
    """
    tables = Tables(spark, source)
    stay_keys = list(cohort.STAY_PERIOD)
    valid_stays = cohort.first_stays(tables.stays).filter("intime < outtime")
    stays = materialise(
        lookup_join(
            valid_stays, tables.admissions.select("hadm_id", "deathtime"), "hadm_id"
        ),
        "stays",
    )
    stored_notes = tables.notes.select("hadm_id", "storetime", "text").dropna(
        subset=["hadm_id", "storetime"]
    )
    notes = lookup_join(
        stored_notes, stays.select(*stay_keys).distinct(), "hadm_id"
    ).filter("storetime < outtime")
    available_notes = notes.withColumn("moment", greatest("storetime", "intime"))
    sums = topic_sums(
        available_notes, load_risk_model(tables, coefficients), *stay_keys, "moment"
    )

    minute = floor(hours_between("intime", "moment") * 60)
    cumulative = running_sums_by_key(
        sums.withColumn("sums", col("sums")[0]),
        stay_keys,
        "moment",
        minute,
        ["n_notes", "sums"],
    )
    risk = col("sums") / col("n_notes")
    stay_summaries = cumulative.groupBy(*stay_keys).agg(
        F.max("n_notes").alias("n_notes"),
        F.max(risk).alias("peak_risk"),
        F.min(when(risk > threshold, col("moment"))).alias("alarm_time"),
    )
    return stays.join(stay_summaries, stay_keys, "left").select(
        "stay_id",
        "hadm_id",
        death_label("deathtime").alias("label"),
        coalesce("n_notes", lit(0)).alias("n_notes"),
        "peak_risk",
        "alarm_time",
        hours_between("alarm_time", "deathtime").alias("lead_hours"),
    )


def model_auroc_difference(
    spark: SparkSession,
    source: SourceLike,
    weights: Weights = DEFAULT_BASELINE_WEIGHTS,
    coefficients: Sequence[float] | None = None,
    hours: int = cohort.OBSERVATION_HOURS,
) -> DataFrame:
    """Compare the in-hospital mortality AUROCs of a stored notes model and a baseline classifier.

    Both models score the same adults with early notes. Returns a single row with each AUROC, their
    difference (notes minus baseline), and a paired 95% confidence interval for the difference.
    """
    tables = Tables(spark, source)
    notes = cohort.early_notes_with_counts(tables.notes, tables.stays, hours)
    notes_scores = mean_features(
        notes, load_risk_model(tables, coefficients)
    ).withColumn("notes", col("features")[0])
    baseline_scores = _score_adults(spark, source, weights).select(
        "subject_id", col("score").alias("baseline")
    )
    paired = notes_scores.join(
        cohort.label_admissions(tables.admissions), "hadm_id"
    ).join(baseline_scores, "subject_id")
    scored = materialise(
        paired.select("subject_id", "label", "baseline", "notes"), "scores"
    )
    return evaluation.compare_aurocs(scored, "baseline", "notes")


def approx_note_auroc(
    spark: SparkSession, source: SourceLike, coefficients: Sequence[float] | None = None
) -> DataFrame:
    """Estimate the note-level mortality AUROC for each note category, to within 0.01."""
    tables = Tables(spark, source)
    model = load_risk_model(tables, coefficients)
    labels = cohort.label_admissions(tables.admissions).select("hadm_id", "label")
    sums = topic_sums(
        lookup_join(load_linked_notes(tables), labels, "hadm_id"),
        model,
        "note_id",
        "label",
        "category",
    )
    scored = sums.select("label", "category", col("sums")[0].alias("score"))
    return evaluation.approximate_auroc(scored, ["category"])


def risk_term_explanations(
    spark: SparkSession,
    source: SourceLike,
    coefficients: Sequence[float] | None = None,
    n_terms: int = N_EXPLANATION_TERMS,
) -> DataFrame:
    """Return the terms with the largest positive contributions to each admission's text-based risk score."""
    tables = Tables(spark, source)
    model = load_risk_model(tables, coefficients)
    risk_terms = model.matrix.select("term", col("weights")[0].alias("effect")).filter(
        col("effect") > 0
    )

    def rank_terms(notes: DataFrame) -> DataFrame:
        tokens = notes.select(
            "hadm_id",
            "n_notes",
            explode(tokenize_for_counting("text", model.lowercase)).alias("term"),
        )
        grouped = lookup_join(tokens, risk_terms, "term", costly=True).groupBy(
            "hadm_id", "n_notes", "term", "effect"
        )
        contribution = col("n_occurrences") * col("effect") / col("n_notes")
        terms = grouped.agg(count("*").alias("n_occurrences")).withColumn(
            "contribution", contribution
        )

        # Treat contributions that differ only by floating-point error as ties.
        order_by = [F.round("contribution", 9).desc(), "term"]
        return top_n_per_group(terms, "hadm_id", order_by, n_terms, "term_rank")

    explanations = apply_per_group(
        tables.notes.select("hadm_id", "text"), "hadm_id", "n_notes", rank_terms
    )
    return explanations.select(
        "hadm_id", "term_rank", "term", "n_occurrences", "contribution"
    )


def _score_adults(
    spark: SparkSession, source: SourceLike, weights: Weights
) -> DataFrame:
    score = sum(
        (col(feature) * float(weight) for feature, weight in weights.items()), lit(0.0)
    )
    return load_baseline_examples(Tables(spark, source)).withColumn("score", score)


def _include_empty_groups(groups: DataFrame, aurocs: DataFrame) -> DataFrame:
    """Return a row for every group, with zero counts for groups that have no examples."""
    return groups.join(aurocs, groups.columns, "left").fillna(
        {"n_dead": 0, "n_alive": 0}
    )
