"""A DataFrame-backed topic model, and topic features for notes and admissions."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from wardsight.functions.text import tokenize_for_counting
from wardsight.functions.vectors import (
    divide_elements,
    dot,
    sum_elements,
    slice_vector,
    vector_sum,
)
from wardsight.operators.frames import select_with_copies, union_by_name
from wardsight.operators.ranking import top_n_per_group
from wardsight.operators.skew import lookup_join, skew_aware_join, spread
from wardsight.operators.vocabulary import assign_term_ids
from wardsight.sources.scratch import materialise
from wardsight.sources.store import StoredTable

N_TOPICS = 35
N_TOP_TERMS = 25

# Maximum number of weights that a projection broadcasts (8 MiB), regardless of vocabulary size.
BROADCAST_WEIGHTS = 2**20

# With more sums than this, an aggregate's generated code grows too large for the JVM to compile.
_MAX_SUM_COLUMNS = 64

# In the fold recurrence, the weight of a note this far from the end underflows to exactly 0 as a double.
_FOLD_DEPTH = 160
FOLD_FLOOR = 1e-200


@dataclass(frozen=True)
class TopicModel:
    """A term-by-topic matrix as ``(term, weights)`` rows. It is never collected on a single machine.

    Jointly fitted models are concatenated in ``weights``, and ``sizes`` holds the number of topics
    in each. ``lowercase`` controls whether tokens are lower-cased before lookup.
    """

    matrix: DataFrame
    sizes: tuple[int, ...]
    lowercase: bool = False

    @classmethod
    def from_table(cls, table: DataFrame) -> "TopicModel":
        """Load a stored model, reading the topic count and the optional ``lowercase`` column from one row."""
        lowercase = "lowercase" if "lowercase" in table.columns else lit(False)
        n_topics, is_lowercase = table.select(F.size("weights"), lowercase).first() or (
            N_TOPICS,
            False,
        )
        return cls(table.select("term", "weights"), (n_topics,), bool(is_lowercase))

    def save(self, table: StoredTable, batch: str | None = None) -> "TopicModel":
        """Overwrite the table with this model, and return a model backed by the stored data."""
        stored = table.replace(
            self.matrix.withColumn("lowercase", lit(self.lowercase)), batch
        )
        return replace(self, matrix=stored.drop("lowercase"))

    @property
    def width(self) -> int:
        """The length of a term's ``weights``."""
        return sum(self.sizes)

    @property
    def sections(self) -> list[range]:
        """The index range in ``weights`` of each jointly fitted model."""
        return [
            range(*bounds)
            for bounds in itertools.pairwise(
                itertools.accumulate(self.sizes, initial=0)
            )
        ]

    def separate(self) -> list["TopicModel"]:
        """Split jointly fitted models into individual models."""
        return [
            self._derive(slice_vector("weights", positions), len(positions))
            for positions in self.sections
        ]

    def combined_with(self, coefficients: Sequence[float]) -> "TopicModel":
        """Compose the model with a linear classifier, giving a single-topic model that outputs a note's score."""
        if len(coefficients) != self.width:
            raise ValueError(
                f"The model has {self.width} topics but {len(coefficients)} coefficients were given."
            )
        return self._derive(array(dot("weights", coefficients)), 1)

    def entries(self) -> DataFrame:
        """Explode the matrix into ``(term, topic, weight)`` rows."""
        return self.matrix.select(
            "term", posexplode("weights").alias("topic", "weight")
        )

    def topic_totals(self) -> list[float]:
        """Return each topic's total weight over all terms."""
        return self.matrix.agg(vector_sum("weights", self.width)).first()[0]

    def _derive(self, weights: Column, size: int) -> "TopicModel":
        return replace(
            self, matrix=self.matrix.withColumn("weights", weights), sizes=(size,)
        )


def get_top_terms(model: TopicModel, n_terms: int = N_TOP_TERMS) -> DataFrame:
    """Return each topic's top positive-weight terms, with ``term_rank``. Ties are broken alphabetically."""
    positive_entries = model.entries().filter(col("weight") > 0)
    return top_n_per_group(
        positive_entries, "topic", [desc("weight"), "term"], n_terms, "term_rank"
    )


def describe_topics(model: TopicModel, n_terms: int = N_TOP_TERMS) -> DataFrame:
    """Return each topic's top terms, with ``weight`` normalised by the topic's total weight."""
    totals = model.matrix.agg(vector_sum("weights", model.width)).scalar()
    normalised_weight = col("weight") / get(totals, col("topic"))
    return get_top_terms(model, n_terms).select(
        "topic", "term_rank", "term", normalised_weight.alias("weight")
    )


def topic_sums(notes: DataFrame, model: TopicModel, *group_cols: str) -> DataFrame:
    """Compute ``n_notes`` and the ``sums`` of token weights per group. Notes without tokens are still counted.

    Tokens are looked up and aggregated map-side, so only partial sums are shuffled. For a large matrix, only
    the most frequent terms' weights are broadcast; counts of the other terms are shuffle-joined to the matrix.
    """
    if model.width > _MAX_SUM_COLUMNS:
        return _topic_sums_in_halves(notes, model, group_cols)
    tokens = posexplode_outer(tokenize_for_counting("text", model.lowercase)).alias(
        "position", "term"
    )
    exploded = spread(select_with_copies(notes, *group_cols, "text")).select(
        *group_cols, "copies", tokens
    )
    matrix = model.matrix.select("term", "weights")
    if matrix.count() * model.width > BROADCAST_WEIGHTS:
        return _sum_weights_by_frequency_split(
            exploded, matrix, model.width, group_cols
        )
    return _sum_token_weights(exploded, matrix, model.width, group_cols).drop(
        "n_tokens"
    )


def _sum_token_weights(
    tokens: DataFrame, lookup: DataFrame, width: int, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_notes``, ``n_tokens`` and ``sums`` per group, over matched tokens and each note's first token."""
    weighted = lookup_join(tokens, lookup, "term", "left", costly=True)
    is_first = expr("coalesce(position, 0) = 0")
    is_matched = expr(
        " OR ".join(
            f"`{name}` IS NOT NULL" for name in lookup.columns if name != "term"
        )
    )
    grouped = weighted.filter(is_first | is_matched).groupBy(*group_cols)
    n_notes = F.sum(when(is_first, col("copies"))).alias("n_notes")
    return grouped.agg(
        n_notes,
        F.sum("copies").alias("n_tokens"),
        vector_sum("weights", width, "copies").alias("sums"),
    )


def _sum_weights_by_frequency_split(
    tokens: DataFrame, matrix: DataFrame, width: int, group_cols: Sequence[str]
) -> DataFrame:
    """Look up common terms' weights directly; map rare terms to ids, count them per group and then join.

    A term's weights sum to its count in the model's corpus, so the highest-weighted terms cover most tokens.
    """
    terms = assign_term_ids(matrix)
    ranked = (
        terms.withColumn("total", sum_elements("weights"))
        .drop("weights")
        .orderBy(desc("total"), "term")
    )
    common_ids = ranked.limit(BROADCAST_WEIGHTS // width).select("term_id")
    common_terms = terms.join(common_ids, "term_id", "left_semi").drop("term_id")
    rare_terms = terms.join(common_ids, "term_id", "left_anti").drop("weights")
    lookup = materialise(union_by_name([common_terms, rare_terms]), "common-weights")
    partial_sums = materialise(
        _sum_token_weights(tokens, lookup, width, [*group_cols, "term_id"]),
        "common-sums",
    )

    common_sums = partial_sums.filter(col("term_id").isNull()).withColumn(
        "n_tokens", lit(1)
    )
    weights = terms.selectExpr("term_id", "weights AS sums").hint("merge")
    rare_weights = skew_aware_join(
        partial_sums.dropna(subset="term_id").drop("sums"), weights, ["term_id"]
    )
    grouped = union_by_name([common_sums, rare_weights]).groupBy(*group_cols)
    return grouped.agg(
        F.sum("n_notes").alias("n_notes"),
        vector_sum("sums", width, "n_tokens").alias("sums"),
    )


def _topic_sums_in_halves(
    notes: DataFrame, model: TopicModel, group_cols: Sequence[str]
) -> DataFrame:
    first_half, second_half = replace(
        model, sizes=(model.width // 2, model.width - model.width // 2)
    ).separate()
    second_sums = topic_sums(notes, second_half, *group_cols).select(
        struct(*group_cols).alias("group"), col("sums").alias("rest")
    )
    joined = topic_sums(notes, first_half, *group_cols).join(
        second_sums, struct(*group_cols) == col("group")
    )
    return joined.select(*group_cols, "n_notes", concat("sums", "rest").alias("sums"))


def topic_sum_aggregates(width: int) -> list[Column]:
    """Return aggregate expressions that roll up the results of :func:`topic_sums` into coarser groups."""
    return [F.sum("n_notes").alias("n_notes"), vector_sum("sums", width).alias("sums")]


def mean_per_topic(sums: DataFrame) -> DataFrame:
    """Explode ``sums`` into one row per ``topic``, with the mean over notes as ``feature``."""
    other_cols = [column for column in sums.columns if column != "sums"]
    exploded = sums.select(*other_cols, posexplode("sums").alias("topic", "feature"))
    return exploded.withColumn("feature", col("feature") / col("n_notes"))


def mean_features(notes: DataFrame, model: TopicModel) -> DataFrame:
    """Return ``(hadm_id, n_notes, features)`` with the mean topic values of each admission's notes."""
    sums = topic_sums(notes.filter(col("hadm_id").isNotNull()), model, "hadm_id")
    return sums.select(
        "hadm_id", "n_notes", divide_elements("sums", "n_notes").alias("features")
    )


def folded_features(notes: DataFrame, model: TopicModel) -> DataFrame:
    """Return ``(hadm_id, n_notes, features)`` pooled with the fold recurrence from earlier studies.

    The recurrence visits an admission's n notes in id order, adding each to an accumulator and dividing by
    n. Unrolled, that is a weighted sum in which the k-th note from the end has weight 1 / n^k and the
    first note has the same weight as the second, so no sequential pass over a group is needed.
    """
    admission_notes = notes.filter(col("hadm_id").isNotNull())
    sums = topic_sums(admission_notes, model, "hadm_id", "note_id")
    exploded_copies = explode(
        array_repeat(
            divide_elements("sums", "n_notes"),
            expr(f"int(least(n_notes, {_FOLD_DEPTH}))"),
        )
    )
    note_values = sums.select("hadm_id", "note_id", exploded_copies.alias("values"))
    last_notes = top_n_per_group(
        note_values, "hadm_id", [desc("note_id")], _FOLD_DEPTH, "from_end"
    )
    note_counts = (
        select_with_copies(admission_notes, "hadm_id")
        .groupBy("hadm_id")
        .agg(F.sum("copies").alias("n_notes"))
    )
    with_counts = last_notes.join(note_counts, "hadm_id")
    weighted = with_counts.withColumn(
        "weight", F.pow("n_notes", -least("from_end", col("n_notes") - 1))
    )
    pooled = weighted.groupBy("hadm_id", "n_notes").agg(
        vector_sum("values", model.width, "weight").alias("features")
    )
    thresholded = transform(
        "features", lambda value: when(F.abs(value) < FOLD_FLOOR, 0.0).otherwise(value)
    )
    return pooled.withColumn("features", thresholded)


POOLING_FUNCTIONS = {"mean": mean_features, "fold": folded_features}
