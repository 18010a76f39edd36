"""Modelling run configuration and the pipeline steps that use it. The defaults match the study design."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from wardsight.operators import cohort, lda, sampling, svm
from wardsight.operators.keywords import KEYWORDS_PER_ADMISSION
from wardsight.operators.subgradient import fit_by_subgradient
from wardsight.operators.topic_model import N_TOPICS, POOLING_FUNCTIONS, TopicModel
from wardsight.operators.vocabulary import build_vocabulary
from wardsight.sources.files import join_path
from wardsight.sources.scratch import materialise
from wardsight.sources.tables import Tables

OUTCOMES = ("dod", "deathtime")

_ALLOWED_VALUES = {
    "outcome": OUTCOMES,
    "solver": ("newton", "subgradient"),
    "pooling": tuple(POOLING_FUNCTIONS),
}
_POSITIVE_FIELDS = {
    "hours",
    "n_topics",
    "n_keywords",
    "max_terms",
    "topic_iterations",
    "svm_iterations",
    "penalty",
}


@dataclass(frozen=True, kw_only=True)
class Training:
    """Configuration for labelling, the patient-level train/test split and linear SVM training.

    outcome: 'dod' for any recorded death of the patient, or 'deathtime' for in-hospital death during the
        example's admission (or any of the patient's admissions if the example has none).
    solver: 'newton', or 'subgradient' for the fixed-step method used in earlier studies.
    """

    outcome: str = "dod"
    train_fraction: float = sampling.TRAIN_FRACTION
    solver: str = "newton"
    svm_iterations: int = svm.MAX_ITERATIONS
    penalty: float = svm.PENALTY
    seed: int = sampling.SEED

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name in _POSITIVE_FIELDS and value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}.")
            if name in _ALLOWED_VALUES and value not in _ALLOWED_VALUES[name]:
                raise ValueError(
                    f"{name} must be one of {', '.join(_ALLOWED_VALUES[name])}, not {value!r}."
                )

    def run_folder(self, folder: str) -> str:
        """Return the run's output folder, using a subfolder if the outcome is not the model's default."""
        return (
            folder
            if self.outcome == type(self).outcome
            else join_path(folder, f"outcome={self.outcome}")
        )

    def split(self) -> Column:
        """Return a column that assigns each example to 'train' or 'test' by patient."""
        return sampling.patient_split(self.train_fraction, self.seed)

    def train(self, examples: DataFrame, n_features: int) -> svm.LinearModel:
        """Fit a linear SVM on the unscaled ``features`` of the 'train' rows, without an intercept."""
        train_df = examples.filter(sampling.is_training_row())
        if self.solver == "subgradient":
            return fit_by_subgradient(
                train_df, n_features, self.svm_iterations, self.penalty
            )
        return svm.fit_svm(
            train_df,
            svm.SvmTask(range(n_features), penalty=self.penalty),
            self.svm_iterations,
        )


@dataclass(frozen=True, kw_only=True)
class Recipe(Training):
    """Configuration for extracting topic features from notes and training a classifier on them.

    hours: the observation cutoff, in hours from the start of the first stay.
    n_keywords, max_terms: the number of keywords per admission, and the maximum vocabulary size.
    lowercase: whether to lowercase tokens before counting. If false, only lower-case tokens are counted.
    pooling: 'mean', or 'fold' for the running formula used in earlier studies.
    survivor_fraction: the fraction of survivor admissions to keep when downsampling.
    """

    outcome: str = "deathtime"
    hours: int = cohort.OBSERVATION_HOURS
    n_topics: int = N_TOPICS
    n_keywords: int = KEYWORDS_PER_ADMISSION
    max_terms: int | None = None
    lowercase: bool = False
    topic_iterations: int = lda.ITERATIONS
    pooling: str = "mean"
    survivor_fraction: float = sampling.SURVIVOR_FRACTION
    svm_iterations: int = 500

    def baseline(self) -> Training:
        """Return a baseline config with the same split, solver and penalty, and the baseline's default outcome."""
        return Training(
            train_fraction=self.train_fraction,
            solver=self.solver,
            penalty=self.penalty,
            seed=self.seed,
        )

    def run_folder(self, folder: str) -> str:
        """Return the run's subfolder, so that runs with different hours or topic counts don't overwrite it."""
        return join_path(
            super().run_folder(folder), f"hours={self.hours}", f"topics={self.n_topics}"
        )

    def split(self) -> Column:
        """Return a column that assigns each labelled admission to 'dropped', 'train' or 'test'."""
        return sampling.rebalanced_split(
            self.survivor_fraction, self.train_fraction, self.seed
        )

    def admissions(self, tables: Tables, *extra_columns: str) -> DataFrame:
        """Return all admissions with their ``label``, ``split`` and any ``extra_columns``."""
        labelled = cohort.label_admissions(tables.admissions, *extra_columns)
        if self.outcome == "dod":
            labelled = cohort.relabel_by_patient(labelled, tables.patients, "dod")
        return labelled.withColumn("split", self.split())

    def observed_notes(self, tables: Tables) -> DataFrame:
        """Return the early notes, materialised because topic fitting and inference read them several times."""
        notes = cohort.early_notes_with_counts(tables.notes, tables.stays, self.hours)
        return materialise(
            notes.select("note_id", "stay_id", "copies", "hadm_id", "text"),
            "early-notes",
        )

    def vocabulary(self, notes: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Build the vocabulary from the keywords of every admission in ``notes``."""
        return build_vocabulary(notes, stop_words, self.n_keywords, self.max_terms)

    def fit_topics(
        self,
        notes: DataFrame,
        stop_words: DataFrame,
        topic_counts: Sequence[int] | None = None,
    ) -> lda.TopicFit:
        """Build the vocabulary from ``notes`` and fit one topic model, or one for each of ``topic_counts``."""
        vocabulary = self.vocabulary(notes, stop_words)
        topic_counts = topic_counts or (self.n_topics,)
        return lda.fit_topics(
            notes,
            vocabulary,
            topic_counts,
            self.topic_iterations,
            self.seed,
            self.lowercase,
        )

    def learn_topics(
        self,
        notes: DataFrame,
        stop_words: DataFrame,
        topic_counts: Sequence[int] | None = None,
    ) -> TopicModel:
        """Run :meth:`fit_topics` and return only the model."""
        return self.fit_topics(notes, stop_words, topic_counts).model

    def features(self, notes: DataFrame, topic_model: TopicModel) -> DataFrame:
        """Return ``(hadm_id, n_notes, features)`` for every admission in ``notes``."""
        return POOLING_FUNCTIONS[self.pooling](notes, topic_model)


BASELINE_TRAINING_CONFIG = Training()
STUDY_CONFIG = Recipe()
