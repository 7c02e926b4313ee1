"""Tests that the synthetic export resembles the real one without leaking its data."""

from collections import Counter

import numpy as np
import pytest

from feedloom.operators.survey.synthetic import generate_synthetic_export
from feedloom.queries import feedback, feedback_sql
from feedloom.sources.form import MULTI_SELECT, NOTES
from feedloom.sources.survey_export import read_export_csv
from tests.compare import rows_of, run_duckdb_query, read_table_rows
from tests.questionnaire import FORM, submissions


def selections(row: dict) -> frozenset:
    return frozenset(
        (q, code) for q in MULTI_SELECT for code in row[q].split(",") if code
    )


def test_preserves_option_shares_without_leaking_real_data(spark, data_dir, tmp_path):
    tables_dir = str(data_dir / "sf0.1")
    synthetic_rows = rows_of(
        feedback.synthetic_survey_export(spark, tables_dir, str(tmp_path))
    )
    real_rows = run_duckdb_query(tables_dir, feedback_sql.EXPORT_SUBMISSIONS)
    ids = sorted(row["submission_id"] for row in synthetic_rows)
    assert ids == sorted(f"sample-{number + 1}" for number in range(len(real_rows)))
    assert all(None not in row.values() for row in synthetic_rows)
    assert all(
        row["score_1"] in range(61) and row["score_2"] in range(13)
        for row in synthetic_rows
    )
    for column in ("respondent_id", "company_name", "respondent_email", *NOTES):
        real_values = {(row[column] or "").lower() for row in real_rows}
        assert real_values.isdisjoint(row[column].lower() for row in synthetic_rows)

    pattern_counts = Counter(map(selections, real_rows))
    assert all(pattern_counts[selections(row)] != 1 for row in synthetic_rows)
    options = sorted(frozenset.union(*pattern_counts))
    synthetic_matrix, real_matrix = (
        np.array(
            [
                [option in selected for option in options]
                for selected in map(selections, rows)
            ],
            int,
        )
        for rows in (synthetic_rows, real_rows)
    )
    max_cooccurrence_error = np.abs(
        synthetic_matrix.T @ synthetic_matrix - real_matrix.T @ real_matrix
    ).max() / len(real_rows)
    assert max_cooccurrence_error <= 0.01 + 2 / len(real_rows) ** 0.5

    [commit_dir] = tmp_path.glob("commit=*")
    published_df = read_export_csv(spark, str(commit_dir))
    assert published_df.columns == list(read_table_rows(tables_dir, "survey_export")[0])
    assert published_df.count() == len(real_rows)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_single_submission_is_not_copied_and_seeded_output_is_deterministic(
    spark, n_rows
):
    submission = {"blockers": "Cash", "company_name": "Azienda fittizia demo1-1"}
    real_df = submissions(spark, *[submission] * n_rows)
    columns = ["company_name", *MULTI_SELECT]
    first_run, second_run = (
        generate_synthetic_export(real_df, FORM, columns, seed=7).collect()
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == n_rows
    assert all(
        row[0] != submission["company_name"] and "".join(row[1:]) != "Cash"
        for row in first_run
    )
