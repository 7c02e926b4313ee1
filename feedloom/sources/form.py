"""Survey form definition: fields, answer options, feedback bands and message templates.

These small, manually maintained tables are collected once and embedded in the plan as literals,
so scoring and feedback generation are row-level operations with no joins, in batch or streaming.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_join, col, get

from feedloom.functions.constants import typed_literal, string_array_literal
from feedloom.functions.numbers import coerce_integer
from feedloom.functions.text import trim_to_null
from feedloom.functions.times import parse_utc_time
from feedloom.session import collect_settings
from feedloom.sources.tables import read_table

RESPONDENT_FIELDS = (
    "respondent_id",
    "submitted_at",
    "company_name",
    "respondent_email",
)
MULTI_SELECT = (
    "challenges",
    "blockers",
    "areas",
    "decision_basis",
    "analytics_ai_risks",
)
SINGLE_SELECT = (
    "info_access_answer",
    "tacit_expertise_answer",
    "analytics_ai_strategy_orientation",
)
NOTES = ("strategic_challenges_notes", "blockers_notes", "recurring_decision_questions")
PROFILE = (
    "company_location",
    "employees",
    "revenue",
    "sector",
    "market",
    "production_strategy",
)
AREA_DETAILS = ("criticality", "owner_name", "owner_email")

# Fields calculated by the form itself: two scores, their components and the feedback text.
TENSION_FIGURES = (
    "strat_objective",
    "block_severity",
    "strat_tension",
    "functional_load",
    "score_1",
)
MATURITY_FIGURES = ("info_access", "decision_make", "know_transfer", "score_2")
FIGURES = TENSION_FIGURES + MATURITY_FIGURES
CALCULATED = (*FIGURES, "feedback_title", "feedback_desc")
SCORE_MAXIMA = {"score_1": 60, "score_2": 12}

SCALAR_FIELDS = RESPONDENT_FIELDS + SINGLE_SELECT + NOTES + PROFILE + CALCULATED
SUBMISSION_FIELDS = (
    ("submission_id", *RESPONDENT_FIELDS)
    + MULTI_SELECT
    + SINGLE_SELECT
    + NOTES
    + PROFILE
    + CALCULATED
)


def parse_scalar(name: str, text: Column) -> Column:
    """Parse one of the ``SCALAR_FIELDS`` to its target type. Invalid values become null."""
    if name in FIGURES:
        return coerce_integer(text).alias(name)
    return (
        parse_utc_time(text) if name == "submitted_at" else trim_to_null(text)
    ).alias(name)


def flatten_submissions(submissions: DataFrame, *leading_cols: str) -> DataFrame:
    """Select the ``SUBMISSION_FIELDS``, converting multi-select arrays to comma-separated codes."""
    flattened = {question: array_join(question, ",") for question in MULTI_SELECT}
    return submissions.select(*leading_cols, *SUBMISSION_FIELDS).withColumns(flattened)


@dataclass(frozen=True)
class Option:
    """An answer option. ``key`` is the name of its checkbox column in the export."""

    key: str
    code: str
    label: str
    points: int = 0


@dataclass(frozen=True)
class Form:
    """The answer options for each question, in display order."""

    by_question: Mapping[str, list[Option]]

    @classmethod
    def from_options(cls, options: DataFrame) -> Self:
        """Build the form from a DataFrame with the ``survey_options`` schema."""
        by_question: dict[str, list[Option]] = {}
        rows = collect_settings(options, "survey_options")
        for row in sorted(rows, key=lambda row: (row.option_no, row.option_code)):
            option = Option(
                row.option_key, row.option_code, row.option_label, row.points or 0
            )
            by_question.setdefault(row.question, []).append(option)
        return cls(by_question)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Self:
        """Load the form from the input tables in ``tables_dir``."""
        return cls.from_options(read_table(spark, tables_dir, "survey_options"))

    def options(self, question: str) -> list[Option]:
        """Return a question's options, or an empty list if it is not in the form."""
        return self.by_question.get(question, [])

    def option_array(self, question: str) -> Column:
        """Return a question's options as a literal array of structs."""
        return typed_literal(
            [asdict(option) for option in self.options(question)],
            "array<struct<code string, label string, points int>>",
        )

    def code_array(self, question: str) -> Column:
        """Return a question's option codes as a literal array."""
        return string_array_literal(option.code for option in self.options(question))

    def selected(self, question: str) -> Column:
        """Return the options that a submission selected for a multi-select question."""
        return F.filter(
            self.option_array(question), lambda o: array_contains(question, o.code)
        )

    def answered(self, question: str) -> Column:
        """Return the first option whose label matches the answer to a single-select question."""
        return get(
            F.filter(self.option_array(question), lambda o: o.label == col(question)), 0
        )


@dataclass(frozen=True)
class Band:
    """Static feedback for one dimension's scores from ``lo`` to ``hi``, inclusive."""

    band_id: int
    dimension: str
    lo: int
    hi: int
    title: str
    description: str


def read_bands(spark: SparkSession, tables_dir: str) -> list[Band]:
    """Read the feedback bands from ``tables_dir``."""
    rows = collect_settings(
        read_table(spark, tables_dir, "feedback_bands"), "feedback_bands"
    )
    return [Band(**row.asDict()) for row in rows]


def read_templates(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Read the prompt and email templates from ``tables_dir``, keyed by name."""
    templates = read_table(spark, tables_dir, "message_templates")
    return dict(collect_settings(templates, "message_templates"))


@dataclass(frozen=True)
class FeedbackSettings:
    """The form, score bands and templates used to generate feedback for a submission."""

    form: Form
    bands: list[Band]
    templates: Mapping[str, str]

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Self:
        """Load the settings from the input tables in ``tables_dir``."""
        readers = (Form.from_tables, read_bands, read_templates)
        return cls(*(read(spark, tables_dir) for read in readers))
