"""Long-format views of the multi-select, matrix and repeated answers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    first,
    inline,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedloom.functions.text import ascii_lower, is_valid_address
from feedloom.sources.survey_export import LABEL_SEPARATOR


def get_selected_options(marks_df: DataFrame) -> DataFrame:
    """Return one row per selected option, with its source field type (checkbox or combined)."""
    decided_by = when(col("checkbox").isNull(), "combined").otherwise("checkbox")
    return (
        marks_df.select("submission_id", "question", inline("marks"))
        .where("selected")
        .select(
            "submission_id",
            "question",
            col("code").alias("option_code"),
            col("label").alias("option_label"),
            decided_by.alias("decided_by"),
        )
    )


def encode_multiselect(marks_df: DataFrame) -> DataFrame:
    """Encode each answer as consistent flags and labels, and report conflicts in the export."""
    labels = F.filter("marks", lambda mark: mark.selected).label
    flags = transform("marks", lambda mark: when(mark.selected, "1").otherwise("0"))
    return marks_df.select(
        "submission_id",
        "question",
        array_join(flags, "").alias("flags"),
        size(labels).alias("selected_count"),
        when(size(labels) > 0, array_join(labels, LABEL_SEPARATOR)).alias(
            "combined_answer"
        ),
        exists("marks", lambda mark: mark.checkbox.eqNullSafe(~mark.listed)).alias(
            "disagrees"
        ),
    )


def explode_challenge_blocker_pairs(submissions_df: DataFrame) -> DataFrame:
    """Return one row per challenge-blocker link, flagging whether the blocker was also selected."""
    links_df = submissions_df.select(
        "submission_id", col("blockers").alias("selected"), inline("challenge_links")
    )
    return links_df.withColumn("blocker", explode("blockers")).select(
        "submission_id",
        "challenge",
        "blocker",
        array_contains("selected", col("blocker")).alias("blocker_selected"),
    )


def explode_area_criticalities(submissions_df: DataFrame) -> DataFrame:
    """Return one row per affected area, with its criticality and contact person."""
    return submissions_df.select("submission_id", inline("area_details"))


def rank_followup_contacts(scored_df: DataFrame) -> DataFrame:
    """Rank each submission's area owners for follow-up by most criticalities, then most areas."""
    contact_keys = ["submission_id", "owner_email"]
    areas_df = (
        scored_df.select(
            "submission_id",
            "company_name",
            "score_1",
            posexplode("area_details").alias("place", "details"),
        )
        .select("*", "details.*")
        .where(is_valid_address(col("owner_email")))
        .withColumn("owner_email", ascii_lower(col("owner_email")))
    )
    position_if_named = when(col("owner_name").isNotNull(), col("place"))
    sorted_areas = sort_array(collect_list(struct("place", "area"))).area
    contacts_df = areas_df.groupBy(*contact_keys).agg(
        min_by("owner_name", position_if_named).alias("owner_name"),
        first("company_name").alias("company_name"),
        first("score_1").alias("score_1"),
        array_join(sorted_areas, ",").alias("areas"),
        count("*").cast("int").alias("area_count"),
        count("criticality").cast("int").alias("criticalities"),
    )
    rank_window = Window.partitionBy("submission_id").orderBy(
        desc("criticalities"), desc("area_count"), "owner_email"
    )
    return contacts_df.withColumn("call_order", row_number().over(rank_window))


def answer_items(*questions: str) -> Column:
    """Return a submission's multi-select answers as an array of ``question:code`` strings."""
    return concat(
        *(prefix_codes(lit(question), col(question)) for question in questions)
    )


def prefix_codes(prefix: Column, codes: Column) -> Column:
    """Format each code as ``prefix:code``."""
    return transform(codes, lambda code: concat(prefix, lit(":"), code))
