"""Extract recurring issues and weak signals from respondents' free-text answers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    inline,
    least,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
)

from feedloom.functions.text import words
from feedloom.functions.times import SECONDS_PER_DAY
from feedloom.operators.groups import join_null_safe
from feedloom.operators.survey.italian import (
    extract_content_stems,
    extract_noun_phrases,
)
from feedloom.session import materialize
from feedloom.sources.form import NOTES

# Markup, placeholders, email addresses and file paths, which are irrelevant to a note's topic.
_NOISE_PATTERN = r"<[^<>]*+>|\{\{\w++\}\}|(?<!\S)[^\s@\\]*+[@\\]\S*+"


@dataclass(frozen=True)
class ThemeRules:
    """Thresholds for classifying a phrase as a theme, a recurring issue or a weak signal."""

    min_submissions: int = 3
    recurring_share: float = 0.05
    recent_days: int = 30
    min_z_score: float = 3.0


DEFAULT_THEME_RULES = ThemeRules()


def extract_note_themes(
    submissions: DataFrame, rules: ThemeRules = DEFAULT_THEME_RULES
) -> DataFrame:
    """Return one row per noun phrase used in the notes or criticalities of several submissions.

    Phrases that differ only in grammatical number or prepositions are grouped under their most
    frequent wording. ``kind`` is ``recurring`` if a large enough share of the submissions with free
    text use the theme. A rarer theme is a ``weak_signal`` if it is significantly overrepresented in
    recent days (``is_rising``) or one sector (``is_sector_specific``), and otherwise ``occasional``.
    """
    texts = concat(
        array(*(_tag_text_source(lit(name), col(name)) for name in NOTES)),
        transform(
            "area_details", lambda area: _tag_text_source(area.area, area.criticality)
        ),
    )
    phrases = transform(
        F.filter(texts, lambda entry: entry.text.isNotNull()),
        lambda entry: transform(
            extract_noun_phrases(regexp_replace(entry.text, _NOISE_PATTERN, ".")),
            lambda phrase: struct(
                array_join(extract_content_stems(words(phrase)), " ").alias("topic"),
                phrase.alias("wording"),
                entry.place.alias("place"),
            ),
        ),
    )
    phrases_df = materialize(
        submissions.where(exists(texts, lambda entry: entry.text.isNotNull())).select(
            "sector",
            unix_seconds("submitted_at").alias("second"),
            flatten(phrases).alias("uses"),
        )
    )
    n_with_text, latest_timestamp = phrases_df.agg(count("*"), F.max("second")).first()
    is_recent = (
        col("second") > (latest_timestamp or 0) - rules.recent_days * SECONDS_PER_DAY
    )
    recent_share = phrases_df.where(is_recent).count() / max(n_with_text, 1)

    total = col("submissions")
    is_rising = _is_significantly_higher(
        col("recent_submissions"), total, lit(recent_share), rules
    )
    is_sector_specific = _is_significantly_higher(
        col("top.users"), total, col("top.writers") / n_with_text, rules
    )
    kind = (
        when(total >= rules.recurring_share * n_with_text, "recurring")
        .when(is_rising | is_sector_specific, "weak_signal")
        .otherwise("occasional")
    )
    return (
        _aggregate_theme_counts(phrases_df, is_recent, rules.min_submissions)
        .join(_mode_by_topic(phrases_df, "wording", "theme"), "topic")
        .join(
            _mode_by_topic(phrases_df, "place", "top_place").drop("mentions"), "topic"
        )
        .select(
            "theme",
            kind.alias("kind"),
            "submissions",
            (total / n_with_text).alias("share"),
            "mentions",
            "top_place",
            col("top.sector").alias("top_sector"),
            "recent_submissions",
            is_rising.alias("is_rising"),
            is_sector_specific.alias("is_sector_specific"),
        )
    )


def _tag_text_source(source: Column, text: Column) -> Column:
    return struct(source.alias("place"), text.alias("text"))


def _aggregate_theme_counts(
    phrases_df: DataFrame, is_recent: Column, min_submissions: int
) -> DataFrame:
    """Count submissions per theme and find the ``top`` sector, where it is most prevalent."""
    sector_totals_df = phrases_df.groupBy("sector").agg(count("*").alias("writers"))
    topic_counts_df = (
        phrases_df.withColumn("topic", explode(array_distinct("uses.topic")))
        .groupBy("topic", "sector")
        .agg(count("*").alias("users"), count_if(is_recent).alias("recent"))
    )
    submission_count = col("users")
    ranking_key = struct(
        least(submission_count, lit(min_submissions)),
        submission_count / col("writers"),
        "sector",
    )
    return (
        join_null_safe(topic_counts_df, sector_totals_df, ["sector"])
        .groupBy("topic")
        .agg(
            F.sum("users").alias("submissions"),
            F.sum("recent").alias("recent_submissions"),
            max_by(struct("sector", "users", "writers"), ranking_key).alias("top"),
        )
        .where(col("submissions") >= min_submissions)
    )


def _mode_by_topic(phrases_df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Return each topic's total ``mentions`` and most frequent value of ``input_col``."""
    mode = min_by(input_col, struct(-col("count"), input_col))
    return (
        phrases_df.select(inline("uses"))
        .groupBy("topic", input_col)
        .count()
        .groupBy("topic")
        .agg(F.sum("count").alias("mentions"), mode.alias(output_col))
    )


def _is_significantly_higher(
    observed: Column, total: Column, base_rate: Column, rules: ThemeRules
) -> Column:
    """Return whether a binomial count significantly exceeds its expectation (one-sided z-test)."""
    z_score = try_divide(
        observed - total * base_rate, sqrt(total * base_rate * (1 - base_rate))
    )
    is_significant = (observed >= rules.min_submissions) & (
        z_score >= rules.min_z_score
    )
    return coalesce(is_significant, lit(False))
