"""The whole study as one job that can be stopped and started again."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.frames import create_local_df
from wardsight.plans.baseline import BASELINE_FOLDER, baseline_death_model
from wardsight.plans.ingestion import INGESTION_FOLDER, note_dump_ingest
from wardsight.plans.notes_models import NOTES_FOLDER, notes_death_model
from wardsight.plans.recipe import STUDY_CONFIG, Recipe, Training
from wardsight.plans.shared import finished_run
from wardsight.session import run_concurrently
from wardsight.sources.files import join_path
from wardsight.sources.scratch import resolve_output_folder
from wardsight.sources.tables import SourceLike

_SUMMARY_SCHEMA = "stage string, n_rows bigint, n_dead bigint, n_train bigint, n_test bigint, auroc double"


def study_run(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    recipe: Recipe = STUDY_CONFIG,
) -> DataFrame:
    """Ingest the note exports, run the notes model and the baseline model, and summarise each stage.

    A stage writes its metrics last. One that has them, for the same settings, is finished and is
    kept; any other is run from its start. The summary is read from the stored metrics either way.
    """
    output = resolve_output_folder(spark, output)

    def stage(
        job: Callable[..., DataFrame], subfolder: str, *settings: Training
    ) -> tuple:
        stored_metrics = partial(
            finished_run, spark, join_path(output, subfolder), *settings
        )
        if (metrics := stored_metrics()) is None:
            job(spark, source, output, *settings)
            metrics = stored_metrics()
        return job.__name__, *map(
            metrics.get, ("n_rows", "n_dead_rows", "n_train", "n_test", "auroc")
        )

    stages = [
        partial(stage, note_dump_ingest, INGESTION_FOLDER),
        partial(stage, notes_death_model, recipe.run_folder(NOTES_FOLDER), recipe),
        partial(stage, baseline_death_model, BASELINE_FOLDER, recipe.baseline()),
    ]
    return create_local_df(spark, run_concurrently(spark, *stages), _SUMMARY_SCHEMA)
