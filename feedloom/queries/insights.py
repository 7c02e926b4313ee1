"""Queries that analyze survey responses across companies."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.survey import (
    answer_sets,
    answers,
    benchmarks,
    score_model,
    scoring,
    themes,
)
from feedloom.operators.survey.segments import Segmentation
from feedloom.session import materialize, new_work_path
from feedloom.sinks.tables import VersionedTable
from feedloom.sinks.weights import save_weights, weights_to_dataframe
from feedloom.sources.form import Form, read_bands
from feedloom.sources.survey_export import load_submissions


def followup_interview_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the area owners to contact for each company's follow-up interview, in call order."""
    scored = scoring.score_strategic_tension(load_submissions(spark, tables_dir))
    return answers.rank_followup_contacts(scored)


def option_shares_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each option's selection rate per sector and its lift over the overall rate."""
    return benchmarks.compute_option_shares_by_sector(
        *_load_submissions_and_form(spark, tables_dir)
    )


def challenge_blocker_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate challenges and their blockers across all respondents."""
    submissions, form = _load_submissions_and_form(spark, tables_dir)
    return benchmarks.build_challenge_blocker_matrix(
        scoring.score_strategic_tension(submissions), form
    )


def score_band_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate companies by sector, tension band and maturity band, with all subtotals."""
    banded_submissions = scoring.assign_feedback(
        _load_scored_submissions(spark, tables_dir), read_bands(spark, tables_dir)
    )
    return benchmarks.build_score_band_cube(banded_submissions)


def peer_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute percentile ranks of both scores among companies of the same sector and size."""
    return benchmarks.compute_peer_score_ranks(
        _load_scored_submissions(spark, tables_dir)
    )


def respondent_score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute score and blocker changes between each respondent's consecutive submissions."""
    return benchmarks.compute_respondent_score_changes(
        _load_scored_submissions(spark, tables_dir)
    )


def frequent_answer_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent itemsets of challenges, blockers and areas with at least 10% support."""
    return answer_sets.find_frequent_itemsets(load_submissions(spark, tables_dir))


def survey_note_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract recurring issues and weak signals from the notes and area criticalities."""
    return themes.extract_note_themes(load_submissions(spark, tables_dir))


def learn_form_scores(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Fit and save a model of the form's scoring, then predict both scores for each submission."""
    examples = _load_score_examples(spark, tables_dir)
    weights = score_model.fit_score_model(examples)
    save_weights(spark, home or new_work_path(spark, "score-model"), weights)
    return score_model.predict_scores(examples, weights)


def form_score_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the form's scoring weight for each answer, to replace the placeholder weights."""
    return weights_to_dataframe(
        spark, score_model.fit_score_model(_load_score_examples(spark, tables_dir))
    )


def respondent_segments(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Cluster submissions into four segments by answer similarity and save the segment profiles."""
    segmentation = Segmentation(*_load_submissions_and_form(spark, tables_dir))
    profiles_table = VersionedTable(
        spark, home or new_work_path(spark, "segment-profiles")
    )
    profiles_table.replace(segmentation.profiles().coalesce(1))
    return segmentation.members()


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each segment by its selection rate for each option."""
    return Segmentation(*_load_submissions_and_form(spark, tables_dir)).profiles()


def _load_submissions_and_form(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, Form]:
    form = Form.from_tables(spark, tables_dir)
    return load_submissions(spark, tables_dir, form), form


def _load_scored_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.with_scores(*_load_submissions_and_form(spark, tables_dir))


def _load_score_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(
        score_model.build_score_examples(*_load_submissions_and_form(spark, tables_dir))
    )
