"""Template rendering for LLM prompts and respondent emails."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    size,
    transform,
    when,
)

from feedloom.functions.text import escape_html, fill_template, is_valid_address
from feedloom.operators.survey.scoring import assign_feedback, with_scores
from feedloom.sources.form import NOTES, PROFILE, FeedbackSettings, Form

READY, NO_REFLECTION = "ready", "no_reflection"

# Template placeholders populated directly from the column of the same name.
PROMPT_COLUMNS = (
    "company_name",
    "core_feedback_strategic_tension",
    "core_feedback_epistemic_maturity",
    *NOTES,
    "analytics_ai_strategy_orientation",
    "company_profile",
)
EMAIL_COLUMNS = (
    "company_name",
    "score_1",
    "score_2",
    "feedback_title",
    "feedback_desc",
    "reflection",
)


def with_company_profile(submissions_df: DataFrame) -> DataFrame:
    """Add ``company_profile`` (concatenated profile answers) and ``fields_given`` (their count)."""
    fields = array_compact(array(*(concat(lit(f"{name}: "), name) for name in PROFILE)))
    text = nullif(array_join(fields, "; "), lit(""))
    return submissions_df.withColumns(
        {"company_profile": text, "fields_given": size(fields)}
    )


def render_prompts(
    assessed_df: DataFrame, form: Form, templates: Mapping[str, str]
) -> DataFrame:
    """Add ``system_message`` and ``user_message`` to submissions with assigned feedback."""
    criticalities = transform(
        "area_details",
        lambda area: concat(area.area_label, lit(": "), area.criticality),
    )
    values = {name: col(name) for name in PROMPT_COLUMNS} | {
        "area_criticalities": array_join(criticalities, "\n"),
        "analytics_ai_risks": array_join(
            form.selected("analytics_ai_risks").label, "; "
        ),
    }
    return with_company_profile(assessed_df).withColumns(
        {
            "system_message": fill_template(templates.get("system_prompt"), values),
            "user_message": fill_template(templates.get("user_prompt"), values),
        }
    )


def prepare_prompts(submissions_df: DataFrame, settings: FeedbackSettings) -> DataFrame:
    """Score submissions, attach their feedback and render their prompts."""
    assessed_df = assign_feedback(
        with_scores(submissions_df, settings.form), settings.bands
    )
    return render_prompts(assessed_df, settings.form, settings.templates)


def delivery_status() -> Column:
    """Return ``READY`` or the hold reason for a submission joined with its ``reflection``."""
    return (
        when(~is_valid_address(col("respondent_email")), "no_recipient")
        .when(col("reflection").isNull(), NO_REFLECTION)
        .otherwise(READY)
    )


def render_emails(submissions_df: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Render one email per submission that has a valid address and a ``reflection``.

    Template values come from respondents and the model, so they are HTML-escaped in the body, and
    line breaks in the subject are replaced to prevent header injection.
    """
    raw_values = {name: col(name).cast("string") for name in EMAIL_COLUMNS}
    escaped_values = {name: escape_html(value) for name, value in raw_values.items()}
    subject = fill_template(templates.get("email_subject"), raw_values)
    return submissions_df.where(delivery_status() == READY).select(
        "submission_id",
        col("respondent_email").alias("recipient"),
        lit(templates.get("control_bcc")).cast("string").alias("bcc"),
        regexp_replace(subject, r"[\r\n]+", " ").alias("subject"),
        fill_template(templates.get("email_html"), escaped_values).alias("html_body"),
    )
