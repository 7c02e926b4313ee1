"""Generate a synthetic export that matches the answer statistics of the real one.

Only the marginal and pairwise selection frequencies of options are taken from the real submissions.
Answers are sampled from a dichotomized Gaussian with those frequencies (Emrich and Piedmonte,
1991), so no synthetic submission derives from an individual real submission.
"""

import math
from collections.abc import Sequence
from itertools import count
from statistics import NormalDist

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    concat,
    concat_ws,
    cos,
    date_add,
    floor,
    format_string,
    get,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from feedloom.functions.constants import typed_literal, string_array_literal
from feedloom.operators.groups import evaluate_once, union_all
from feedloom.session import materialize
from feedloom.sources.form import (
    AREA_DETAILS,
    MULTI_SELECT,
    NOTES,
    SINGLE_SELECT,
    SCORE_MAXIMA,
    Form,
    Option,
)
from feedloom.sources.survey_export import LABEL_SEPARATOR

DEFAULT_SEED = 1

# Samples that could re-identify a real submission are redrawn. After this many attempts, each retry
# flips more answers at random, in case the frequencies allow hardly any other combination.
CORRELATED_DRAWS = 4
MAX_DRAWS = 60

# Synthetic values for the company profile columns.
PROFILE_VALUES = {
    "company_location": ("Borgo Esempio", "Porto Modello", "Valle Campione"),
    "employees": ("1-9", "10-49", "50-249", "250+"),
    "revenue": ("under 2 M", "2-10 M", "10-50 M", "over 50 M"),
    "sector": ("Settore Alfa", "Settore Beta", "Settore Gamma"),
    "market": ("B2B", "B2C"),
}


def generate_synthetic_export(
    submissions: DataFrame, form: Form, columns: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a wide synthetic export with the given ``columns`` and the same row count as the input.

    No row has a combination of multi-select answers that is unique to one real submission. Ids,
    names, addresses and notes include a tag that appears in no real value.
    """
    options = [
        (question, option)
        for question in MULTI_SELECT
        for option in form.options(question)
    ]
    selection_flags = (
        array_contains(question, option.code) for question, option in options
    )
    free_text = concat_ws(
        " ",
        *("respondent_id", "company_name", "respondent_email", *NOTES),
        *(f"area_details.{name}" for name in AREA_DETAILS),
    )
    real_df = materialize(
        submissions.select(
            array(*selection_flags).cast("array<int>").alias("flags"),
            regexp_extract_all(lower(free_text), lit("demo[0-9]+"), 0).alias("tags"),
        )
    )
    candidate_tags = (f"demo{number}" for number in count(1))
    tag = next(
        tag
        for tag in candidate_tags
        if real_df.where(array_contains("tags", tag)).isEmpty()
    )
    export_cols = _build_export_columns(form, options, tag, seed)
    return _sample_answers(real_df, len(options), seed).select(
        *(
            export_cols.get(name, lit(None)).cast("string").alias(name)
            for name in columns
        )
    )


def _sample_answers(real_df: DataFrame, n_options: int, seed: int) -> DataFrame:
    """Sample rows with a 1-based ``number`` and multi-hot ``flags`` for the selected options."""
    n_submissions = real_df.count()
    thresholds, factor = _fit_gaussian(
        _count_cooccurrences(real_df, n_options) / max(n_submissions, 1)
    )
    factor_col = typed_literal(factor.tolist(), "array<array<double>>")
    thresholds_col = typed_literal(thresholds.tolist(), "array<double>")
    unique_patterns_df = materialize(
        real_df.groupBy("flags").count().where(col("count") == 1)
    )

    def sample_flags(df: DataFrame, attempt: int) -> DataFrame:
        flip_probability = min(max(attempt - CORRELATED_DRAWS, 0) / 20, 0.5)

        def sample_normal(_: Column, index: Column) -> Column:
            radius = sqrt(-2 * log(_uniform(seed, attempt, index, "radius")))
            return radius * cos(2 * math.pi * _uniform(seed, attempt, index, "angle"))

        def compute_flag(factor_row: Column, index: Column) -> Column:
            terms = zip_with(factor_row, "normals", lambda a, b: a * b)
            is_selected = (
                aggregate(terms, lit(0.0), lambda acc, x: acc + x)
                < thresholds_col[index]
            )
            is_flipped = _uniform(seed, attempt, index, "flip") < flip_probability
            return (is_selected != is_flipped).cast("int")

        normals_df = evaluate_once(df, normals=transform(thresholds_col, sample_normal))
        return evaluate_once(
            normals_df, flags=transform(factor_col, compute_flag)
        ).drop("normals")

    pending_df = real_df.sparkSession.range(1, n_submissions + 1).toDF("number")
    accepted_dfs = []
    for attempt in range(1, MAX_DRAWS + 1):
        sampled_df = materialize(
            sample_flags(pending_df, attempt).join(unique_patterns_df, "flags", "left")
        )
        accepted_dfs.append(
            sampled_df.where(col("count").isNull()).select("number", "flags")
        )
        pending_df = sampled_df.where(col("count").isNotNull()).select("number")
        if pending_df.isEmpty():
            return union_all(accepted_dfs)
    raise ValueError(
        "The form leaves no combination of answers that gives no submission away"
    )


def _count_cooccurrences(real_df: DataFrame, n_options: int) -> np.ndarray:
    """Return the option co-occurrence matrix, with per-option counts on the diagonal."""
    selected_df = real_df.select(
        "flags", posexplode("flags").alias("option", "flag")
    ).where("flag = 1")
    cooccurrences = Summarizer.numNonZeros(array_to_vector(col("flags")))
    counts = np.zeros((n_options, n_options))
    for option, option_counts in (
        selected_df.groupBy("option").agg(cooccurrences).collect()
    ):
        counts[option] = option_counts.toArray()
    return counts


def _fit_gaussian(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a dichotomized Gaussian and return its thresholds and correlation matrix factor."""
    marginals = np.clip(np.diag(frequencies), 1e-12, 1 - 1e-12)
    thresholds = np.array([NormalDist().inv_cdf(marginal) for marginal in marginals])
    a = thresholds[:, None, None]
    b = thresholds[None, :, None]
    midpoints = (np.arange(64) + 0.5) / 64
    # Bisect on the angle whose sine is the correlation; the joint probability is Plackett's integral.
    angle = np.zeros_like(frequencies)
    step = math.pi / 4
    for _ in range(20):
        theta = angle[..., None] * midpoints
        density = np.exp(
            (2 * a * b * np.sin(theta) - a * a - b * b) / (2 * np.cos(theta) ** 2)
        )
        joint = np.outer(marginals, marginals) + density.mean(axis=-1) * angle / (
            2 * math.pi
        )
        angle = angle + step * np.sign((frequencies - joint).round(9))
        step = step / 2
    correlations = np.sin(angle)
    np.fill_diagonal(correlations, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    factor = eigenvectors * np.sqrt(np.maximum(eigenvalues, 0)) @ eigenvectors.T
    return thresholds, (factor / np.linalg.norm(factor, axis=1, keepdims=True)).round(9)


def _build_export_columns(
    form: Form, options: list[tuple[str, Option]], tag: str, seed: int
) -> dict[str, Column]:
    """Build the export's column expressions from ``number`` and ``flags``."""
    is_selected = {
        o.key: col("flags")[index] == 1 for index, (_, o) in enumerate(options)
    }

    def format_with_tag(template: str) -> Column:
        return format_string(template.format(f"{tag}-%d"), "number")

    def sample_value(name: str, values: Sequence[str]) -> Column:
        return get(
            string_array_literal(values),
            floor(_uniform(seed, name) * len(values)).cast("int"),
        )

    def get_labels(question: str) -> Column:
        selected_labels = (
            when(is_selected[o.key], o.label) for o in form.options(question)
        )
        return array_compact(array(*selected_labels).cast("array<string>"))

    tension = {
        "strat_objective": size(get_labels("challenges")),
        "block_severity": 2 * size(get_labels("blockers")),
        "strat_tension": size(get_labels("challenges"))
        * size(F.slice(get_labels("blockers"), 1, 3)),
        "functional_load": size(get_labels("areas")),
    }
    maturity = {
        name: floor(5 * _uniform(seed, name))
        for name in ("info_access", "decision_make", "know_transfer")
    }
    day = date_add(
        lit("2025-01-01").cast("date"), (90 * _uniform(seed, "day")).cast("int")
    )
    choices = {
        q: [o.label for o in form.options(q)]
        for q in (*SINGLE_SELECT, "production_strategy")
    }
    export_cols = {
        "submission_id": format_string("sample-%d", "number"),
        "respondent_id": format_with_tag("respondent-{}"),
        "submitted_at": concat(day.cast("string"), lit(" 10:00:00")),
        "company_name": format_with_tag("Azienda fittizia {}"),
        "respondent_email": format_with_tag("info@{}.example"),
        **{
            name: format_with_tag("Testo inventato per la dimostrazione {}.")
            for name in NOTES
        },
        **{
            name: sample_value(name, values)
            for name, values in (choices | PROFILE_VALUES).items()
        },
        **{q: array_join(get_labels(q), LABEL_SEPARATOR) for q in MULTI_SELECT},
        **{key: upper(flag.cast("string")) for key, flag in is_selected.items()},
        **tension,
        **maturity,
        "score_1": least(sum(tension.values()), lit(SCORE_MAXIMA["score_1"])),
        "score_2": sum(maturity.values()),
    }
    for challenge in form.options("challenges"):
        linked_blockers = when(is_selected[challenge.key], export_cols["blockers"])
        export_cols[f"blockers_for_{challenge.code}"] = linked_blockers
    area_templates = {
        "criticality": "Criticità inventata {}.",
        "owner_name": "Referente fittizio {}",
        "owner_email": "referente@{}.example",
    }
    for area in form.options("areas"):
        for name, text in area_templates.items():
            export_cols[f"{area.code}_{name}"] = when(
                is_selected[area.key], format_with_tag(text)
            )
    return export_cols


def _uniform(seed: int, *salts: Column | str | int) -> Column:
    """Return a deterministic uniform value in (0, 1), hashed from the seed, ``number`` and salts."""
    n_buckets = 1 << 50
    hash_value = xxhash64(lit(seed), "number", *map(lit, salts))
    return (pmod(hash_value, lit(n_buckets)) + 0.5) / n_buckets
