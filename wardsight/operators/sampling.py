"""Deterministic class rebalancing, splits and folds, based on a row's ids and a seed rather than row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, when

from wardsight.functions.draws import uniform_draw

# The study's sampling design: downsample survivors to 50%, then apply a 70/30 train/test split.
SURVIVOR_FRACTION = 0.5
TRAIN_FRACTION = 0.7
SEED = 11

TRAIN, TEST, DROPPED = "train", "test", "dropped"


def is_sampled(fraction: float = SURVIVOR_FRACTION, seed: int = SEED) -> Column:
    """True for every death and for a random ``fraction`` of the surviving admissions."""
    _validate_fraction(fraction)
    return (col("label") == 1) | (uniform_draw("hadm_id", "keep", seed) < fraction)


def patient_split(train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Assign 'train' or 'test', keeping all of a patient's rows in the same split."""
    _validate_fraction(train_fraction)
    return when(
        uniform_draw("subject_id", "split", seed) < train_fraction, TRAIN
    ).otherwise(TEST)


def rebalanced_split(
    fraction: float = SURVIVOR_FRACTION,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> Column:
    """Assign the patient's split, or 'dropped' for survivors excluded by downsampling."""
    return when(
        is_sampled(fraction, seed), patient_split(train_fraction, seed)
    ).otherwise(DROPPED)


def patient_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``n_folds`` - 1, keeping all of a patient's rows in the same fold."""
    return floor(uniform_draw("subject_id", "fold", seed) * n_folds).cast("int")


def is_training_row() -> Column:
    """True where the ``split`` column is 'train'."""
    return col("split") == TRAIN


def class_count_columns() -> list[Column]:
    """Return aggregate expressions that count label 1 as ``n_dead`` and label 0 as ``n_alive``."""
    return [
        expr("count_if(label = 1) AS n_dead"),
        expr("count_if(label = 0) AS n_alive"),
    ]


def class_counts(labelled_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_dead`` and ``n_alive``, overall or per group."""
    return labelled_df.groupBy(*group_cols).agg(*class_count_columns())


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}.")
