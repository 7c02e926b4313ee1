"""Parse the form's webhook payloads into submissions, with the schema in ``survey_export``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    get,
    struct,
    transform,
    when,
)

from feedloom.functions.text import trim_to_null
from feedloom.functions.variants import (
    as_list,
    as_object,
    json_text,
    json_type,
    get_field,
)
from feedloom.sources.form import (
    AREA_DETAILS,
    CALCULATED,
    MULTI_SELECT,
    NOTES,
    SINGLE_SELECT,
    PROFILE,
    RESPONDENT_FIELDS,
    Form,
    parse_scalar,
)
from feedloom.sources.json_documents import with_json_document

RECEIPT_ORDER = ["received_at", "receipt_id"]
EMAIL_FIELD = "respondent_email"

# JSON path of each scalar field in the payload.
FIELD_PATHS = {
    **{name: name for name in RESPONDENT_FIELDS},
    **{name: f"answers.{name}" for name in SINGLE_SELECT + NOTES},
    **{name: f"profile.{name}" for name in PROFILE},
    **{name: f"calculated.{name.capitalize()}" for name in CALCULATED},
}


def parse_payloads(webhooks: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its ``submission_id``, null if missing or invalid."""
    raw_id = get_field(col("document"), "submission_id")
    id_text = raw_id.try_cast("string")
    is_valid_id = (json_type(raw_id) == "string") & trim_to_null(id_text).isNotNull()
    parsed = with_json_document(webhooks, "payload")
    return parsed.withColumn("submission_id", when(is_valid_id, id_text))


def select_unreadable_payloads(parsed: DataFrame) -> DataFrame:
    """Return receipts without a valid submission id, with the ``problem`` and the raw payload."""
    problem = when(col("document").isNull(), "invalid_json").otherwise(
        "no_submission_id"
    )
    return parsed.where(col("submission_id").isNull()).select(
        "receipt_id", "received_at", problem.alias("problem"), "payload"
    )


def extract_respondent_email() -> Column:
    """Extract the respondent's email address from a parsed payload."""
    return parse_scalar(
        EMAIL_FIELD, json_text(get_field(col("document"), FIELD_PATHS[EMAIL_FIELD]))
    )


def select_receipt_emails(parsed: DataFrame) -> DataFrame:
    """Select the ordering columns, submission id and respondent email of each valid receipt."""
    return parsed.where(col("submission_id").isNotNull()).select(
        *RECEIPT_ORDER, "submission_id", extract_respondent_email()
    )


def extract_survey_fields(
    parsed: DataFrame, form: Form, extracted: Sequence[str] = ()
) -> DataFrame:
    """Return one submission per valid receipt. A JSON type mismatch affects only that value.

    ``extracted`` lists the scalar fields that are already columns of ``parsed``.
    """
    document = col("document")
    remaining_fields = [name for name in FIELD_PATHS if name not in extracted]
    scalars = array(
        *(get_field(document, FIELD_PATHS[name]) for name in remaining_fields)
    )
    typed_cols = {
        name: parse_scalar(name, get("texts", index))
        for index, name in enumerate(remaining_fields)
    }
    area_entries = transform(as_list(get_field(document, "answers.areas")), _area_entry)
    unpacked = parsed.where(col("submission_id").isNotNull()).withColumns(
        {
            "texts": transform(scalars, json_text),
            "area_entries": area_entries,
            "links": as_object(get_field(document, "answers.challenge_blockers")),
        }
    )

    def filter_valid_codes(question: str, codes: Column) -> Column:
        return coalesce(array_intersect(form.code_array(question), codes), array())

    def extract_codes(question: str) -> Column:
        if question == "areas":
            return col("area_entries.area")
        return _as_string_array(get_field(document, f"answers.{question}"))

    def build_link(challenge: Column) -> Column:
        blockers = filter_valid_codes(
            "blockers", _as_string_array(col("links")[challenge])
        )
        return struct(challenge.alias("challenge"), blockers.alias("blockers"))

    def build_area_details(area: Column) -> Column:
        entry = get(F.filter("area_entries", lambda entry: entry.area == area.code), 0)
        details = (trim_to_null(entry[name]).alias(name) for name in AREA_DETAILS)
        return struct(area.code.alias("area"), area.label.alias("area_label"), *details)

    selections = {
        question: filter_valid_codes(question, extract_codes(question))
        for question in MULTI_SELECT
    }
    return unpacked.withColumns(selections).select(
        "receipt_id",
        "received_at",
        "submission_id",
        *(typed_cols.get(name, name) for name in FIELD_PATHS),
        *MULTI_SELECT,
        transform("challenges", build_link).alias("challenge_links"),
        transform(form.selected("areas"), build_area_details).alias("area_details"),
    )


def _as_string_array(value: Column) -> Column:
    return transform(as_list(value), json_text)


def _area_entry(entry: Column) -> Column:
    return struct(
        *(
            json_text(get_field(entry, key)).alias(key)
            for key in ("area", *AREA_DETAILS)
        )
    )
