"""Schemas and readers for input tables, each a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.session import apply_json_settings
from feedloom.sources.layouts import (
    PIPE_LAYOUT,
    SEMICOLON_LAYOUT,
    SOURCE_A,
    SOURCE_B,
    FeedLayout,
)

FEED_TABLES = {SOURCE_A: "feed_a_rows", SOURCE_B: "feed_b_rows"}

# Jobs that parse JSON start from these tables, so reading one applies the JSON session settings.
JSON_TABLES = ("catalog_responses", "survey_webhooks")


def _feed_schema(layout: FeedLayout) -> str:
    return "line_id long, delivery_id long, " + ", ".join(
        f"{f} string" for f in layout.fields
    )


# The columns of survey_export depend on the form, so its schema is inferred from its files.
SCHEMAS = {
    "feed_deliveries": (
        "delivery_id long, source_name string, file_path string, modified_at timestamp, "
        "arrived_at timestamp"
    ),
    "refresh_cycles": "cycle_id long, started_at timestamp, forced boolean, output_lost boolean",
    "feed_a_rows": _feed_schema(SEMICOLON_LAYOUT),
    "feed_b_rows": _feed_schema(PIPE_LAYOUT),
    "catalog_responses": (
        "response_id long, delivery_id long, page_no long, attempt int, fetched_at timestamp, "
        "http_status int, response_body string"
    ),
    "landed_files": (
        "file_id long, listing_no int, source_name string, file_path string, "
        "modified_at timestamp, file_bytes binary"
    ),
    "survey_webhooks": "receipt_id long, received_at timestamp, payload string",
    "model_replies": (
        "reply_id long, submission_id string, attempt int, replied_at timestamp, "
        "http_status int, reply_text string"
    ),
    "survey_options": (
        "option_key string, question string, option_code string, option_no int, "
        "option_label string, points int"
    ),
    "feedback_bands": (
        "band_id long, dimension string, lo int, hi int, title string, description string"
    ),
    "message_templates": "template_name string, template_text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    if name in JSON_TABLES:
        apply_json_settings(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{tables_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one input table as a stream of its existing and new files, oldest first."""
    if name in JSON_TABLES:
        apply_json_settings(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream needs a directory or glob. Braces make a glob, so a single file works too.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")
