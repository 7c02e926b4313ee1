"""Format and tone checks for model-generated reflections."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    size,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from feedloom.functions.constants import typed_literal, string_array_literal
from feedloom.functions.text import join_matching_names, words
from feedloom.operators.groups import evaluate_once
from feedloom.operators.survey.italian import (
    extract_content_stems,
    gulpease_index,
    get_label_stems,
)
from feedloom.operators.survey.reflections import filter_usable_replies
from feedloom.operators.tasks import repartition_for_parallelism
from feedloom.session import materialize
from feedloom.sources.form import MULTI_SELECT, NOTES, Band, Form

# Stop words for language detection, and greetings and closings (the email already adds its own).
ITALIAN_MARKERS = ("il", "la", "di", "che", "e", "per", "un", "non")
ENGLISH_MARKERS = ("the", "of", "and", "to", "is", "it", "for", "that")
GREETINGS = ("gentile", "egregio", "buongiorno", "salve", "dear", "hello")
CLOSINGS = ("cordiali saluti", "distinti saluti", "best regards")

# Patterns for content that is inappropriate in a business letter.
TONE_VIOLATION_PATTERNS = {
    "exclamation": "!",
    "shouting": r"\p{Lu}{6,}",
    "emoji": r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]|[:;]-?\)",
    "markup": r"</?[A-Za-z][^<>]*>|\*\*|(?m:^#+ )",
    "placeholder": r"\{\{\w+\}\}",
    "slang": r"(?iU)\b(?:ciao|boh|vabbè|ok|roba|casino|figo|un sacco)\b",
}


def check_reflections(replies: DataFrame, bands: Sequence[Band]) -> DataFrame:
    """Validate each usable reply against the prompt's requirements.

    A reply must be two or three paragraphs of Italian, with no greeting, closing or fixed feedback.
    """
    text = col("text")
    tokens = col("words")
    paragraphs = col("parts")
    feedback_texts = [band.description.lower() for band in bands if band.description]
    tokenized_df = (
        filter_usable_replies(replies)
        .withColumn("text", lower("reflection"))
        .withColumns({"words": words(text), "parts": split(text, r"(?U)\n\s*\n")})
    )
    checks_df = tokenized_df.select(
        "reply_id",
        "submission_id",
        size(paragraphs).alias("paragraphs"),
        _is_italian(tokens).alias("is_italian"),
        coalesce(get(tokens, 0).isin(*GREETINGS), lit(False)).alias("has_greeting"),
        _contains_any(element_at(paragraphs, -1), CLOSINGS).alias("has_closing"),
        _contains_any(text, feedback_texts).alias("repeats_feedback"),
    )
    has_boilerplate = greatest("has_greeting", "has_closing", "repeats_feedback")
    passes = col("paragraphs").between(2, 3) & col("is_italian") & ~has_boilerplate
    return checks_df.withColumn("passes", passes)


def _is_italian(tokens: Column) -> Column:
    def count_markers(markers: Sequence[str]) -> Column:
        return size(F.filter(tokens, lambda token: token.isin(*markers)))

    return count_markers(ITALIAN_MARKERS) > count_markers(ENGLISH_MARKERS)


def _contains_any(text: Column, phrases: Sequence[str]) -> Column:
    return exists(string_array_literal(phrases), lambda phrase: text.contains(phrase))


@dataclass(frozen=True)
class ToneThresholds:
    """Thresholds for the readability, grounding and restatement checks."""

    min_readability: float = 40.0
    min_grounding: float = 0.15
    max_restated_share: float = 0.4
    restated_words: int = 8


DEFAULT_TONE_THRESHOLDS = ToneThresholds()


def review_tone(
    replies: DataFrame,
    submissions: DataFrame,
    form: Form,
    thresholds: ToneThresholds = DEFAULT_TONE_THRESHOLDS,
) -> DataFrame:
    """Compute tone metrics for each usable reply and flag those that need manual review.

    * Professional: matches none of the ``TONE_VIOLATION_PATTERNS``.
    * Accessible: is in Italian and meets the ``readability`` threshold.
    * Grounded: mentions a selected option (``options_echoed``) or meets the threshold for
      ``grounding``, the overlap coefficient between its content stems and those of the
      respondent's free text. Null if the submission has neither selected options nor free text.
    * Restating: ``restated_share``, the share of its n-grams found in that free text, is too high.

    The ``verdict`` is ``revise`` if any check fails, otherwise ``unjudged`` if grounding could not
    be evaluated, otherwise ``ok``.
    """
    free_text = concat_ws("\n", *NOTES, "area_details.criticality")
    # Materialize this side to a plain scan so Spark can split skewed reply partitions in the join.
    answer_cols = free_text.alias("own_text"), _selected_option_stems(form).alias(
        "option_topics"
    )
    answers_df = materialize(submissions.select("submission_id", *answer_cols))
    # Spark estimates its size from a few compressed export columns and would broadcast all the text.
    joined_df = filter_usable_replies(replies).join(
        answers_df.hint("merge"), "submission_id", "left"
    )
    repartitioned_df = repartition_for_parallelism(joined_df, "reply_id")
    is_readable = col("readability") >= thresholds.min_readability
    checks = {
        "is_professional": col("lapses") == "",
        "is_accessible": coalesce(is_readable, lit(False)),
        "is_grounded": greatest(
            col("grounding") >= thresholds.min_grounding, col("options_echoed") > 0
        ),
        "restates_answers": col("restated_share") > thresholds.max_restated_share,
    }
    passes = expr(
        "is_professional AND is_accessible AND is_grounded AND NOT restates_answers"
    )
    verdict = when(passes, "ok").when(~passes, "revise").otherwise("unjudged")
    metrics_df = _measure_tone(repartitioned_df, thresholds.restated_words)
    return metrics_df.withColumns(checks).withColumn("verdict", verdict)


def _selected_option_stems(form: Form) -> Column:
    """Return the label stems of each option selected in a submission."""

    def get_question_stems(question: str) -> Column:
        stems = {
            option.code: get_label_stems(option.label)
            for option in form.options(question)
        }
        stems_by_code = typed_literal(stems, "map<string, array<string>>")
        return transform(question, lambda code: stems_by_code[code])

    return concat(*map(get_question_stems, MULTI_SELECT))


def _measure_tone(df: DataFrame, ngram_size: int) -> DataFrame:
    reflection = col("reflection")
    reply_tokens = col("said")
    answer_tokens = col("heard")
    free_text = coalesce("own_text", lit(""))
    features_df = evaluate_once(
        evaluate_once(df, said=words(reflection), heard=words(free_text)),
        topics_said=extract_content_stems(reply_tokens),
        topics_heard=extract_content_stems(answer_tokens),
        runs_said=_ngram_hashes(reply_tokens, ngram_size),
        runs_heard=_ngram_hashes(answer_tokens, ngram_size),
    )
    shared_stem_count = size(array_intersect("topics_said", "topics_heard"))
    min_stem_count = least(greatest(size("topics_said"), lit(1)), size("topics_heard"))
    shared_ngram_count = size(array_intersect("runs_said", "runs_heard"))
    mentioned_options = F.filter(
        "option_topics", lambda stems: arrays_overlap(stems, "topics_said")
    )
    violations = join_matching_names(
        {
            name: reflection.rlike(pattern)
            for name, pattern in TONE_VIOLATION_PATTERNS.items()
        }
    )
    return features_df.select(
        "reply_id",
        "submission_id",
        violations.alias("lapses"),
        when(_is_italian(reply_tokens), gulpease_index(reflection, reply_tokens)).alias(
            "readability"
        ),
        try_divide(shared_stem_count, min_stem_count).alias("grounding"),
        when(array_size("option_topics") > 0, size(mentioned_options)).alias(
            "options_echoed"
        ),
        zeroifnull(try_divide(shared_ngram_count, size("runs_said"))).alias(
            "restated_share"
        ),
    )


def _ngram_hashes(tokens: Column, ngram_size: int) -> Column:
    """Return the distinct hashes of all word n-grams of length ``ngram_size``."""
    end_tokens = F.slice(tokens, ngram_size, size(tokens))
    hashes = transform(
        end_tokens, lambda _, start: xxhash64(F.slice(tokens, start + 1, ngram_size))
    )
    return array_distinct(hashes)
