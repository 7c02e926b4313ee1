"""Validate submissions, audit missed feedback and redact submissions for publication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from feedloom.functions.text import is_valid_address
from feedloom.operators.groups import union_all
from feedloom.operators.survey.messages import READY
from feedloom.operators.survey.reflections import is_usable_reply
from feedloom.operators.survey.scoring import is_in_range
from feedloom.sources.form import (
    CALCULATED,
    MULTI_SELECT,
    SINGLE_SELECT,
    PROFILE,
    SCORE_MAXIMA,
    Form,
    flatten_submissions,
)
from feedloom.sources.webhooks import RECEIPT_ORDER

VALIDATED_COLUMNS = (
    "respondent_email",
    "company_name",
    "submitted_at",
    "challenges",
    *SCORE_MAXIMA,
)

# Allowlist of published columns, so a new question stays private until it is added here.
PUBLISHABLE_COLUMNS = (
    "submitted_at",
    *MULTI_SELECT,
    *SINGLE_SELECT,
    *PROFILE,
    *CALCULATED,
)


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Return one row per failed check. Requires the raw text of ``VALIDATED_COLUMNS``."""
    checks = [
        ("bad_email", "respondent_email", ~is_valid_address(col("respondent_email"))),
        ("no_company", "company_name", col("company_name").isNull()),
        ("bad_time", "submitted_at", col("submitted_at").isNull()),
        ("no_challenge", "challenges", size("challenges") == 0),
        *((f"{score}_missing", score, col(score).isNull()) for score in SCORE_MAXIMA),
        *((f"{score}_range", score, ~is_in_range(score)) for score in SCORE_MAXIMA),
    ]
    violations = (
        when(
            is_invalid,
            struct(lit(name).alias("problem"), col(f"raw_{column}").alias("raw_value")),
        )
        for name, column, is_invalid in checks
    )
    return submissions.select(
        "submission_id", inline(array_compact(array(*violations)))
    )


def audit_missed_feedback(
    export: DataFrame, receipts: DataFrame, replies: DataFrame
) -> DataFrame:
    """Report the ``stage`` at which feedback stopped for every submission found in any input.

    The three inputs are unioned and aggregated once instead of being joined.
    """
    has_recipient = is_valid_address(col("respondent_email")).alias("has_recipient")
    events_df = union_all(
        [
            export.select("submission_id", lit(True).alias("exported")),
            receipts.select(
                "submission_id", struct(*RECEIPT_ORDER, has_recipient).alias("receipt")
            ),
            replies.select("submission_id", is_usable_reply().alias("usable")),
        ]
    )
    stage = (
        when(count("receipt") == 0, "no_webhook")
        .when(~F.min("receipt").has_recipient, "no_recipient")
        .when(count("usable") == 0, "never_prompted")
        .when(count_if("usable") == 0, "model_failed")
        .otherwise(READY)
    )
    return events_df.groupBy("submission_id").agg(
        (count("exported") > 0).alias("in_export"),
        count("receipt").alias("receipts"),
        count("usable").alias("model_calls"),
        count_if("usable").alias("usable_replies"),
        stage.alias("stage"),
    )


def redact_submissions(
    submissions: DataFrame,
    form: Form,
    allowed_columns: Sequence[str] = PUBLISHABLE_COLUMNS,
) -> DataFrame:
    """Select the allowed columns. Answers matching no option label are nulled as free text."""
    label_cols = {
        question: form.answered(question).label
        for question in (*SINGLE_SELECT, "production_strategy")
    }
    return (
        flatten_submissions(submissions)
        .withColumns(label_cols)
        .select(*allowed_columns)
    )
