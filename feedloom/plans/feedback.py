"""Build an outbox of feedback emails from survey submissions. This module does not send them."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from feedloom.functions.text import is_valid_address
from feedloom.operators.groups import union_all
from feedloom.operators.survey.messages import (
    EMAIL_COLUMNS,
    NO_REFLECTION,
    READY,
    delivery_status,
    prepare_prompts,
    render_emails,
)
from feedloom.operators.survey.reflections import (
    DEFAULT_MODEL_SETTINGS,
    ModelSettings,
    TextModel,
    generate_reflections,
    get_earliest_reflections,
)
from feedloom.operators.tasks import repartition_for_parallelism
from feedloom.session import materialize, materialize_partitions
from feedloom.sinks.tables import UpsertTable, VersionedTable
from feedloom.sources.form import FeedbackSettings
from feedloom.sources.survey_export import read_export_csv, read_survey_export
from feedloom.sources.tables import read_table

PROMPT_FIELDS = ("submission_id", "system_message", "user_message")

CALLS_PER_WAVE = 5_000
RESULTS_PER_FILE = 20_000

# Maps prompts to ``submission_id`` and ``reflection``, with at most one row per submission.
Reflector = Callable[[DataFrame], DataFrame]


def make_replay_reflector(spark: SparkSession, tables_dir: str) -> Reflector:
    """Create a reflector that replays the ``model_replies`` table, rereading it on each call."""

    def replay_reflections(prompts: DataFrame) -> DataFrame:
        replies = read_table(spark, tables_dir, "model_replies")
        return get_earliest_reflections(
            replies.join(prompts, "submission_id", "left_semi")
        )

    return replay_reflections


class CachedModelReflector:
    """A reflector that calls a text model and caches every result to avoid paying for it twice.

    Calls are made and committed in batches (waves) of about ``calls_per_wave``, so an interrupted
    run loses at most one wave. Each task makes ``calls_per_task`` concurrent calls.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        model_factory: Callable[[], TextModel],
        settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
        calls_per_task: int = 1,
        calls_per_wave: int = CALLS_PER_WAVE,
    ):
        self.results = UpsertTable(spark, table_path, ["submission_id"])
        self.model_factory = model_factory
        self.settings = settings
        self.calls_per_task = calls_per_task
        self.calls_per_wave = calls_per_wave

    def __call__(self, prompts: DataFrame) -> DataFrame:
        """Generate any uncached reflections and return the results for all ``prompts``."""
        pending = prompts = materialize(prompts.select(*PROMPT_FIELDS))
        min_waves = 1
        if self.results.exists():
            cached = self.results.read(only=prompts).where(
                col("reflection").isNotNull()
            )
            pending = materialize(prompts.join(cached, "submission_id", "left_anti"))
            min_waves = 0
        n_pending = pending.count()
        n_waves = max(math.ceil(n_pending / self.calls_per_wave), min_waves)
        waves = [pending] * n_waves
        if n_waves > 1:
            wave_id = pmod(xxhash64("submission_id"), lit(n_waves))
            waves = materialize_partitions(pending, wave_id, n_waves)
        with self.results.loading():
            for wave_prompts in waves:
                self.results.upsert(
                    self._wave_results(wave_prompts, n_pending // n_waves)
                )
        return self.results.read(only=prompts)

    def _wave_results(self, wave_prompts: DataFrame, n_calls: int) -> DataFrame:
        """Generate one wave's reflections, scaling the task and file counts to the wave size.

        The shuffle partition count is tuned for the full input, not one wave. Running more tasks
        than cores adds no concurrency, and each task creates its own client.
        """
        n_files = max(math.ceil(n_calls / RESULTS_PER_FILE), 1)
        max_tasks = max(
            wave_prompts.sparkSession.sparkContext.defaultParallelism, n_files
        )
        results = generate_reflections(
            wave_prompts,
            self.model_factory,
            self.settings,
            self.calls_per_task,
            max_tasks,
        )
        return repartition_for_parallelism(results, "submission_id", max_tasks=n_files)


class FeedbackJob:
    """Generates survey feedback and maintains two tables under ``home``.

    ``submissions`` stores every submission's scores, prompts, reflection and status. ``outbox`` is
    append-only and stores one email per ready submission.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        settings: FeedbackSettings,
        reflector: Reflector,
    ):
        self.spark = spark
        self.home = home
        self.settings = settings
        self.reflector = reflector
        self.submissions = UpsertTable(spark, f"{home}/submissions", ["submission_id"])
        self.outbox = VersionedTable(spark, f"{home}/outbox")

    def run_export(self, export: DataFrame) -> None:
        """Process a wide export's submissions that are not in the outbox, including held ones."""
        submissions = read_survey_export(export, self.settings.form)
        self.answer(self.outbox.without_stored(submissions, "submission_id"))

    def run_csv(self, path: str, header_map: Mapping[str, str] | None = None) -> None:
        """Read an export from CSV files with a header row and pass it to ``run_export``."""
        self.run_export(read_export_csv(self.spark, path, header_map))

    def answer(
        self,
        submissions: DataFrame,
        batch_id: int | None = None,
        pending: DataFrame | None = None,
    ) -> None:
        """Generate feedback for ``submissions`` not in the outbox and stored ``pending`` ones.

        Rerunning a ``batch_id`` is idempotent: it only completes that batch's unfinished writes.
        """
        prompts = prepare_prompts(submissions, self.settings)
        if pending is not None:
            prompts = union_all([prompts, pending.drop("reflection", "status")])
        deliverable = prompts.where(is_valid_address(col("respondent_email")))
        reflections = self.reflector(deliverable).select("submission_id", "reflection")
        feedback = prompts.join(reflections, "submission_id", "left").select(
            *PROMPT_FIELDS,
            *EMAIL_COLUMNS,
            "respondent_email",
            delivery_status().alias("status"),
        )
        committed = self.submissions.read_commit(
            self.submissions.upsert(feedback, batch_id)
        )
        self.outbox.append(render_emails(committed, self.settings.templates), batch_id)

    def waiting(self) -> DataFrame | None:
        """Return submissions that the last ``answer`` call left without a reflection, or None."""
        commit = self.submissions.log.latest()
        if commit is None:
            return None
        pending = self.submissions.read_commit(commit).where(
            col("status") == NO_REFLECTION
        )
        return None if pending.isEmpty() else pending

    def held(self) -> DataFrame:
        """Return submissions that are not ready for delivery, with the reason in ``status``."""
        return self.submissions.read().where(col("status") != READY)

    def results(self) -> DataFrame:
        """Return every submission's status, scores and prompt, plus its queued email, if any."""
        statuses = self.submissions.read().select(
            "submission_id", "status", "score_1", "score_2", "user_message"
        )
        return statuses.join(self.outbox.read(), "submission_id", "left")
