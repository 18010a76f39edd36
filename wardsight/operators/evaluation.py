"""Evaluate mortality risk scores with ROC curves and AUROC."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    min_by,
    percentile,
    percentile_approx,
    sequence,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from wardsight.functions.draws import poisson_draw
from wardsight.functions.vectors import sum_elements
from wardsight.operators.ranking import add_global_running_sums, partition_by_range
from wardsight.operators.sampling import SEED, class_count_columns, class_counts
from wardsight.operators.skew import estimate_task_count
from wardsight.sources.scratch import checkpoint

BOOTSTRAP_RESAMPLES = 1_000

# Two-sided 95% confidence intervals.
_CI_TAIL_PROBABILITY = 0.025


def auroc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_dead``, ``n_alive`` and the exact ``auroc`` of ``(score, label)`` rows, overall or per group.

    AUROC is the fraction of death/survivor pairs that are concordant (the death scores higher), with
    ties counting half. It is null unless both classes are present.
    """
    return auroc_from_counts(class_counts(scored, *by, "score"), by)


def auroc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`auroc` from one row of ``n_dead`` and ``n_alive`` per group and distinct score.

    Pairs are counted without being materialized: first within score ranges, in parallel, and then across
    ranges. A group has at most one range per partition.
    """

    def count_concordant(
        df: DataFrame, group_cols: list[str], order_col: str, concordant_within: Column
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        survivors_below = coalesce(F.sum("n_alive").over(window), lit(0)).cast("double")
        pair_counts = df.withColumn(
            "wins", concordant_within + col("n_dead") * survivors_below
        )
        sums = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_dead", "n_alive", "wins")
        ]
        return pair_counts.groupBy(*group_cols).agg(*sums)

    n_pairs = col("n_dead").cast("double") * col("n_alive")
    range_counts = count_concordant(
        partition_by_range(counts, *by, "score"), [*by, "_range"], "score", n_pairs / 2
    )
    group_counts = count_concordant(range_counts, list(by), "_range", col("wins"))
    return group_counts.select(
        *by, "n_dead", "n_alive", try_divide("wins", n_pairs).alias("auroc")
    )


def approximate_auroc(
    scored: DataFrame, by: Sequence[str], n_quantiles: int = 500
) -> DataFrame:
    """Approximate :func:`auroc` to within ``4 / n_quantiles``, without sorting or shuffling the scores.

    A single pass builds a quantile sketch per class, and AUROC is computed from the two sketches.
    """
    quantile_levels = expr(
        f"array({', '.join(f'{(index + 0.5) / n_quantiles}D' for index in range(n_quantiles))})"
    )

    def quantiles(label: int) -> Column:
        return percentile_approx(
            when(col("label") == label, col("score")), quantile_levels, 2 * n_quantiles
        )

    def u_statistic(tie_break: int) -> Column:
        """Compute Mann-Whitney U from the death quantiles' ranks. Ties count if ``tie_break`` is 1, but not if -1."""
        dead_points = transform("dead", lambda score: array(score, lit(tie_break)))
        sorted_points = sort_array(
            concat(dead_points, transform("alive", lambda score: array(score, lit(0))))
        )
        ranks = transform(sorted_points, lambda point, rank: F.abs(point[1]) * rank)
        return sum_elements(ranks) - n_quantiles * (n_quantiles - 1) / 2

    sketches = scored.groupBy(*by).agg(
        *class_count_columns(), quantiles(1).alias("dead"), quantiles(0).alias("alive")
    )
    return sketches.select(
        *by,
        "n_dead",
        "n_alive",
        ((u_statistic(1) + u_statistic(-1)) / (2 * n_quantiles**2)).alias("auroc"),
    )


def roc_points(scored: DataFrame) -> DataFrame:
    """Compute true and false positive counts, TPR, FPR and PPV with each distinct score as the threshold."""
    counts = class_counts(scored, col("score").alias("threshold"))
    cumulative_counts, totals = add_global_running_sums(
        counts, desc("threshold"), {"tp": "n_dead", "fp": "n_alive"}
    )
    return cumulative_counts.select(
        "threshold",
        "tp",
        "fp",
        try_divide("tp", lit(totals["tp"])).alias("tpr"),
        try_divide("fp", lit(totals["fp"])).alias("fpr"),
        (col("tp") / (col("tp") + col("fp"))).alias("ppv"),
    )


def rank_by_risk(scored: DataFrame) -> DataFrame:
    """Add ``risk_rank``: 1 plus the number of rows with a strictly higher score."""
    counts, _ = add_global_running_sums(
        scored.groupBy("score").count(), desc("score"), {"at_least": "count"}
    )
    ranks = counts.select(
        "score", (col("at_least") - col("count") + 1).alias("risk_rank")
    )
    return scored.join(ranks, "score").select(*scored.columns, "risk_rank")


def bootstrap_auroc(
    scored: DataFrame, n_resamples: int = BOOTSTRAP_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute the exact ``auroc`` with a percentile confidence interval from a patient-level Poisson bootstrap.

    In each resample, all of a patient's rows share one Poisson weight. This needs no list of patients,
    so all resamples are counted in one pass. Resamples with a single class are skipped.
    """
    # Co-locate patients with equal scores so their weighted counts are partially aggregated before the shuffle.
    keys = ["score", "subject_id"]
    patients = (
        class_counts(scored, *keys)
        .repartitionByRange(estimate_task_count(scored), *keys)
        .sortWithinPartitions(*keys)
    )
    exploded = patients.withColumn(
        "resample", explode(sequence(lit(0), lit(n_resamples)))
    )
    is_original = col("resample") == 0
    weight = when(is_original, 1).otherwise(
        poisson_draw("subject_id", "resample", seed=seed)
    )
    sums = [
        F.sum(col(name) * col("copies")).alias(name) for name in ("n_dead", "n_alive")
    ]
    counts = (
        exploded.withColumn("copies", weight).groupBy("resample", "score").agg(*sums)
    )
    resampled_auroc = when(~is_original, col("auroc"))
    return auroc_from_counts(counts, ["resample"]).agg(
        min_by("auroc", "resample").alias("auroc"),
        percentile(resampled_auroc, _CI_TAIL_PROBABILITY).alias("lower_bound"),
        percentile(resampled_auroc, 1 - _CI_TAIL_PROBABILITY).alias("upper_bound"),
    )


def compare_aurocs(scored: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return the AUROCs of two paired score columns, their difference (second minus first) and its confidence interval.

    The variance is estimated from each row's placement value (DeLong et al., 1988), summed per
    patient because a patient's rows aren't independent (Obuchowski, 1997). No resampling is used.
    """
    placements = checkpoint(
        _compute_placement_values(
            _compute_placement_values(scored, first_col), second_col
        )
    )
    is_death = col("label") == 1
    means = [
        avg(when(is_death, col(score_col))) for score_col in (first_col, second_col)
    ]
    n_dead, n_alive, *aurocs = placements.agg(*class_count_columns(), *means).first()
    first_auroc, second_auroc = (lit(value).cast("double") for value in aurocs)
    difference = second_auroc - first_auroc
    influence = (col(second_col) - col(first_col) - difference) / when(
        is_death, n_dead
    ).otherwise(n_alive)
    patients = placements.groupBy("subject_id").agg(F.sum(influence).alias("influence"))
    margin = NormalDist().inv_cdf(1 - _CI_TAIL_PROBABILITY) * sqrt(
        F.sum(col("influence") ** 2)
    )
    return patients.agg(margin.alias("margin")).select(
        first_auroc.alias(f"{first_col}_auroc"),
        second_auroc.alias(f"{second_col}_auroc"),
        difference.alias("difference"),
        (difference - col("margin")).alias("lower_bound"),
        (difference + col("margin")).alias("upper_bound"),
    )


def _compute_placement_values(scored: DataFrame, score_col: str) -> DataFrame:
    """Replace each score with its placement value: the concordant fraction of its pairs with the other class."""
    counts, totals = add_global_running_sums(
        class_counts(scored, score_col),
        score_col,
        {"dead": "n_dead", "alive": "n_alive"},
    )
    dead_placement = try_divide(col("alive") - col("n_alive") / 2, lit(totals["alive"]))
    alive_placement = 1 - try_divide(
        col("dead") - col("n_dead") / 2, lit(totals["dead"])
    )
    placement = when(col("label") == 1, dead_placement).otherwise(alive_placement)
    return (
        scored.join(counts, score_col)
        .withColumn(score_col, placement)
        .select(*scored.columns)
    )
