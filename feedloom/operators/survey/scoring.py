"""Compute a submission's two scores and assign the corresponding fixed feedback.

The form calculates scores with undisclosed weights, so its values always take precedence. The
weights here are only a fallback for missing values; they span the same ranges but are not the form's.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from feedloom.functions.constants import typed_literal
from feedloom.sources.form import SCORE_MAXIMA, Band, Form


@dataclass(frozen=True)
class TensionWeights:
    """Fallback points per selected option, and the cap on links counted per challenge."""

    per_challenge: int = 1
    per_blocker: int = 2
    per_area: int = 1
    links_per_challenge: int = 3


DEFAULT_WEIGHTS = TensionWeights()


def score_strategic_tension(
    submissions: DataFrame, weights: TensionWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Fill nulls in ``score_1`` and its four components, and add ``score_1_supplied``."""
    max_links = lit(weights.links_per_challenge)
    link_counts = transform(
        "challenge_links", lambda link: least(size(link.blockers), max_links)
    )
    fallbacks = {
        "strat_objective": size("challenges") * weights.per_challenge,
        "block_severity": size("blockers") * weights.per_blocker,
        "strat_tension": _array_sum(link_counts),
        "functional_load": size("areas") * weights.per_area,
    }
    return _fill_missing_score(submissions, "score_1", fallbacks)


def score_epistemic_maturity(submissions: DataFrame, form: Form) -> DataFrame:
    """Fill nulls in ``score_2`` and its three components, and add ``score_2_supplied``."""
    fallbacks = {
        "info_access": zeroifnull(form.answered("info_access_answer").points),
        "decision_make": _array_sum(form.selected("decision_basis").points),
        "know_transfer": zeroifnull(form.answered("tacit_expertise_answer").points),
    }
    return _fill_missing_score(submissions, "score_2", fallbacks)


def with_scores(submissions: DataFrame, form: Form) -> DataFrame:
    """Fill missing values for both scores."""
    return score_epistemic_maturity(score_strategic_tension(submissions), form)


def is_in_range(score: str) -> Column:
    """Return whether ``score_1`` or ``score_2`` is in its valid range; null if it is missing."""
    return col(score).between(0, SCORE_MAXIMA[score])


def assign_feedback(scored_df: DataFrame, bands: Sequence[Band]) -> DataFrame:
    """Add each score's band, and use the bands to fill in any feedback the form did not supply."""
    tension_band = _lookup_band(bands, "strategic_tension", col("score_1"))
    maturity_band = _lookup_band(bands, "epistemic_maturity", col("score_2"))
    titles = _concat_non_null(" / ", tension_band.title, maturity_band.title)
    descriptions = _concat_non_null(
        " ", tension_band.description, maturity_band.description
    )
    return scored_df.withColumns(
        {
            "tension_title": tension_band.title,
            "maturity_title": maturity_band.title,
            "core_feedback_strategic_tension": tension_band.description,
            "core_feedback_epistemic_maturity": maturity_band.description,
            "feedback_title": coalesce("feedback_title", titles),
            "feedback_desc": coalesce("feedback_desc", descriptions),
        }
    )


def _fill_missing_score(
    submissions: DataFrame, score: str, fallbacks: Mapping[str, Column]
) -> DataFrame:
    components = {
        name: coalesce(name, fallback) for name, fallback in fallbacks.items()
    }
    total = least(sum(col(name) for name in components), lit(SCORE_MAXIMA[score]))
    return submissions.withColumns(components).withColumns(
        {f"{score}_supplied": col(score).isNotNull(), score: coalesce(score, total)}
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _lookup_band(bands: Sequence[Band], dimension: str, score: Column) -> Column:
    """Return the band with the lowest id whose range contains the score, or null."""
    dimension_bands = sorted(
        (band for band in bands if band.dimension == dimension), key=lambda b: b.band_id
    )
    candidates = typed_literal(
        [asdict(band) for band in dimension_bands],
        "array<struct<lo int, hi int, title string, description string>>",
    )
    return get(F.filter(candidates, lambda band: score.between(band.lo, band.hi)), 0)


def _concat_non_null(separator: str, *texts: Column) -> Column:
    return when(coalesce(*texts).isNotNull(), concat_ws(separator, *texts))
