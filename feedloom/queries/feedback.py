"""Queries that read and score survey submissions and generate feedback."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.operators.survey import (
    answers,
    messages,
    reflection_checks,
    safeguards,
    scoring,
)
from feedloom.operators.survey.reflections import (
    DigestModel,
    TextModel,
    get_earliest_reflections,
)
from feedloom.operators.survey.synthetic import DEFAULT_SEED, generate_synthetic_export
from feedloom.plans.feedback import (
    CALLS_PER_WAVE,
    PROMPT_FIELDS,
    FeedbackJob,
    CachedModelReflector,
    make_replay_reflector,
)
from feedloom.session import new_work_path
from feedloom.sinks.folders import CommitLog
from feedloom.sinks.tables import VersionedTable
from feedloom.sources import survey_export, webhooks
from feedloom.sources.form import (
    MATURITY_FIGURES,
    MULTI_SELECT,
    NOTES,
    SCORE_MAXIMA,
    TENSION_FIGURES,
    FeedbackSettings,
    Form,
    flatten_submissions,
    read_bands,
)
from feedloom.sources.survey_export import load_submissions
from feedloom.sources.tables import read_table


def read_survey_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the wide export into one typed row per submission, mapping answers to option codes."""
    return flatten_submissions(load_submissions(spark, tables_dir))


def extract_survey_fields(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Extract the export's fields from readable webhook payloads and quarantine the rest."""
    payloads = _load_webhook_calls(spark, tables_dir)
    quarantine_table = VersionedTable(
        spark, home or new_work_path(spark, "unreadable-payloads")
    )
    quarantine_table.replace(webhooks.select_unreadable_payloads(payloads))
    submissions = webhooks.extract_survey_fields(
        payloads, Form.from_tables(spark, tables_dir)
    )
    return flatten_submissions(submissions, "receipt_id", "received_at")


def unreadable_webhooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return webhook calls with no parsable submission, along with the failure reason."""
    return webhooks.select_unreadable_payloads(_load_webhook_calls(spark, tables_dir))


def survey_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per selected option across the five multi-select questions."""
    return answers.get_selected_options(_load_option_marks(spark, tables_dir))


def encode_multiselect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each multi-select answer as consistent flags and labels, marking input conflicts."""
    return answers.encode_multiselect(_load_option_marks(spark, tables_dir))


def challenge_blocker_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per challenge-blocker pair linked by a respondent."""
    return answers.explode_challenge_blocker_pairs(load_submissions(spark, tables_dir))


def area_criticalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per affected area with its criticality and contact person."""
    return answers.explode_area_criticalities(load_submissions(spark, tables_dir))


def score_strategic_tension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the strategic tension score and components, with fallbacks where the form has none."""
    scored = scoring.score_strategic_tension(load_submissions(spark, tables_dir))
    is_supplied = col("score_1_supplied").alias("score_supplied")
    return scored.select("submission_id", *TENSION_FIGURES, is_supplied)


def score_epistemic_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the epistemic maturity score and components, with fallbacks where the form has none."""
    form = Form.from_tables(spark, tables_dir)
    scored = scoring.score_epistemic_maturity(
        load_submissions(spark, tables_dir, form), form
    )
    is_supplied = col("score_2_supplied").alias("score_supplied")
    return scored.select("submission_id", *MATURITY_FIGURES, is_supplied)


def assign_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both scores for each submission with the predefined feedback for their bands."""
    form = Form.from_tables(spark, tables_dir)
    scored = scoring.with_scores(load_submissions(spark, tables_dir, form), form)
    return scoring.assign_feedback(scored, read_bands(spark, tables_dir)).select(
        "submission_id",
        "score_1",
        "score_2",
        "tension_title",
        "maturity_title",
        "core_feedback_strategic_tension",
        "core_feedback_epistemic_maturity",
        "feedback_title",
        "feedback_desc",
    )


def company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate each submission's six profile answers into one string of prompt context."""
    profiles = messages.with_company_profile(
        load_submissions(spark, tables_dir, Form({}))
    )
    return profiles.select("submission_id", "company_profile", "fields_given")


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the text model's system and user messages for each submission."""
    settings = FeedbackSettings.from_tables(spark, tables_dir)
    submissions = load_submissions(spark, tables_dir, settings.form)
    return messages.prepare_prompts(submissions, settings).select(*PROMPT_FIELDS)


def generate_reflections(
    spark: SparkSession,
    tables_dir: str,
    model_factory: Callable[[], TextModel] = DigestModel,
    home: str | None = None,
    calls_per_task: int = 1,
    calls_per_wave: int = CALLS_PER_WAVE,
) -> DataFrame:
    """Send all prompts to a text model (a dry-run stub by default) and store replies and errors."""
    reflector = CachedModelReflector(
        spark,
        home or new_work_path(spark, "reflections"),
        model_factory,
        calls_per_task=calls_per_task,
        calls_per_wave=calls_per_wave,
    )
    return reflector(render_prompts(spark, tables_dir))


def check_reflections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each model reply against the prompt's language and format requirements."""
    replies = read_table(spark, tables_dir, "model_replies")
    return reflection_checks.check_reflections(replies, read_bands(spark, tables_dir))


def reflection_tone_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each reply is professional, accessible and grounded without restating answers."""
    replies = read_table(spark, tables_dir, "model_replies")
    form = Form.from_tables(spark, tables_dir)
    return reflection_checks.review_tone(
        replies, load_submissions(spark, tables_dir, form), form
    )


def render_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the feedback email for each submission with a valid address and a usable reply."""
    settings = FeedbackSettings.from_tables(spark, tables_dir)
    scored = scoring.with_scores(
        load_submissions(spark, tables_dir, settings.form), settings.form
    )
    reflections = get_earliest_reflections(
        read_table(spark, tables_dir, "model_replies")
    )
    feedback = scoring.assign_feedback(scored, settings.bands).join(
        reflections, "submission_id"
    )
    return messages.render_emails(feedback, settings.templates)


def survey_feedback_batch(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Queue one email per ready submission in the export and return every submission's status."""
    job = FeedbackJob(
        spark,
        home or new_work_path(spark, "feedback"),
        FeedbackSettings.from_tables(spark, tables_dir),
        make_replay_reflector(spark, tables_dir),
    )
    job.run_export(read_table(spark, tables_dir, "survey_export"))
    return job.results()


def redact_submissions(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Publish a copy of the submissions without ids, addresses, contact persons or free text."""
    form = Form.from_tables(spark, tables_dir)
    redacted_table = VersionedTable(spark, home or new_work_path(spark, "publication"))
    redacted_table.replace(
        safeguards.redact_submissions(load_submissions(spark, tables_dir, form), form)
    )
    return redacted_table.read()


def synthetic_survey_export(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a synthetic CSV export matching the real export's statistics and read it back."""
    form = Form.from_tables(spark, tables_dir)
    columns = read_table(spark, tables_dir, "survey_export").columns
    synthetic = generate_synthetic_export(
        load_submissions(spark, tables_dir, form), form, columns, seed
    )
    csv_options = {"header": True, "escape": '"'}
    with CommitLog(spark, home or new_work_path(spark, "sample-export")).commit(
        whole=True
    ) as commit:
        synthetic.write.csv(commit.folder, **csv_options)
    published = spark.read.csv(
        commit.folder, synthetic.schema, multiLine=True, **csv_options
    )
    identifier_columns = (
        "submission_id",
        "respondent_id",
        "company_name",
        "respondent_email",
    )
    submissions = flatten_submissions(survey_export.read_survey_export(published, form))
    return submissions.select(*identifier_columns, *MULTI_SELECT, *NOTES, *SCORE_MAXIMA)


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report invalid delivery fields and supplied scores for review before emails are sent."""
    submissions = survey_export.read_survey_export(
        read_table(spark, tables_dir, "survey_export"),
        Form.from_tables(spark, tables_dir),
        raw=safeguards.VALIDATED_COLUMNS,
    )
    return safeguards.validate_submissions(submissions)


def missed_feedback_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the export, webhooks and replies to find missed feedback and the failing stage."""
    return safeguards.audit_missed_feedback(
        read_table(spark, tables_dir, "survey_export"),
        webhooks.select_receipt_emails(_load_webhook_calls(spark, tables_dir)),
        read_table(spark, tables_dir, "model_replies"),
    )


def _load_webhook_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return webhooks.parse_payloads(read_table(spark, tables_dir, "survey_webhooks"))


def _load_option_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = read_table(spark, tables_dir, "survey_export")
    return survey_export.read_option_selections(
        export, Form.from_tables(spark, tables_dir)
    )
