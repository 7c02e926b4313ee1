"""Tests for the feedback job, from export to outbox. All submissions and replies are synthetic."""

import csv
import uuid
from functools import partial
from pathlib import Path

import pytest

from feedloom.operators.survey.reflections import DigestModel
from feedloom.plans.feedback import (
    FeedbackJob,
    CachedModelReflector,
    make_replay_reflector,
)
from feedloom.session import create_local_dataframe
from feedloom.sources.survey_export import read_export_csv
from tests.builders import add_rows
from tests.compare import collect_by_key
from tests.questionnaire import SETTINGS, export, make_reply

RESPONDENT_EMAIL = "owner@firm.example"


def make_prompts_df(spark, count):
    return spark.range(count).selectExpr(
        "concat('s', id) AS submission_id",
        "'' AS system_message",
        "'ab' AS user_message",
    )


def test_reruns_complete_outbox_without_duplicates(spark, tmp_path, monkeypatch):
    rows = [
        {"respondent_email": address}
        for address in (RESPONDENT_EMAIL, RESPONDENT_EMAIL, "nobody")
    ]
    job = FeedbackJob(
        spark,
        str(tmp_path / "home"),
        SETTINGS,
        make_replay_reflector(spark, str(tmp_path)),
    )

    def run_job():
        job.run_export(export(spark, *rows))
        return sorted(row.submission_id for row in job.outbox.read().collect())

    add_rows(
        tmp_path,
        "model_replies",
        [make_reply(1, "s0", "Uno"), make_reply(2, "s2", "Due")],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.outbox, "append", lambda *_: 1 / 0)
        run_job()
    assert run_job() == ["s0"]
    held_df = job.held().select("submission_id", "status")
    assert sorted(held_df.collect()) == [
        ("s1", "no_reflection"),
        ("s2", "no_recipient"),
    ]

    add_rows(tmp_path, "model_replies", [make_reply(3, "s1", "Tre")])
    assert run_job() == ["s0", "s1"]
    results = (
        job.results().orderBy("submission_id").select("status", "html_body").collect()
    )
    assert results == [
        ("ready", "<p> 0 Uno</p>"),
        ("ready", "<p> 0 Tre</p>"),
        ("no_recipient", None),
    ]


def test_generates_model_feedback_for_csv_export_with_custom_headers(spark, tmp_path):
    headers = {"Submission ID": "submission_id", "Your firm, e.g. `X`?": "company_name"}
    with (tmp_path / "export.csv").open("w", encoding="utf-8-sig", newline="") as file:
        row = ["007", 'Two\r\n"lines" \\', RESPONDENT_EMAIL]
        csv.writer(file).writerows([[*headers, "respondent_email"], row, []])
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([row, row])
    assert (
        read_export_csv(spark, str(tmp_path / "export.csv")).collect()
        == [tuple(row)] * 3
    )

    reflector = CachedModelReflector(spark, str(tmp_path / "calls"), DigestModel)
    job = FeedbackJob(spark, str(tmp_path / "home"), SETTINGS, reflector)
    job.run_csv(str(tmp_path / "export.csv"), headers)
    [result] = job.results().collect()
    assert (result.submission_id, result.status, result.recipient) == (
        "007",
        "ready",
        RESPONDENT_EMAIL,
    )
    assert result.user_message.startswith('Two\r\n"lines" \\|')


def test_export_part_files_require_matching_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("submission_id,sector\ns1,Tessile")
    (tmp_path / "2.csv").write_text(
        "submission_id,sector\ns2,Sanità", encoding="utf-16"
    )
    assert sorted(read_export_csv(spark, str(tmp_path)).collect()) == [
        ("s1", "Tessile"),
        ("s2", "Sanità"),
    ]
    (tmp_path / "3.csv").write_text("sector,submission_id\nChimica,s3")
    with pytest.raises(Exception, match="different headers"):
        read_export_csv(spark, str(tmp_path)).collect()


def test_retries_only_submissions_without_reflection(spark, tmp_path):
    messages = {"short": "ab", "long": "abcdef", "none": None}
    rows = (
        {"submission_id": name, "user_message": text} for name, text in messages.items()
    )
    prompts_df = create_local_dataframe(
        spark, rows, "submission_id string, system_message string, user_message string"
    )

    length_limited_reflector = CachedModelReflector(
        spark,
        str(tmp_path),
        partial(DigestModel, 3),
        calls_per_wave=2,
        calls_per_task=2,
    )
    first_run = collect_by_key(length_limited_reflector(prompts_df), "submission_id")
    assert [first_run[name]["error"] for name in messages] == [
        None,
        "prompt rejected",
        "prompt rejected",
    ]

    def stub_model(submission_id, system, user, settings):
        return user and f"{submission_id} at {settings.temperature}"

    second_run = collect_by_key(
        CachedModelReflector(spark, str(tmp_path), lambda: stub_model)(prompts_df),
        "submission_id",
    )
    assert second_run["short"] == first_run["short"]
    assert (second_run["long"]["reflection"], second_run["long"]["error"]) == (
        "long at 0.7",
        None,
    )
    assert second_run["none"]["error"] == "the model returned no text"


def test_resumed_run_skips_committed_batches(spark, tmp_path, monkeypatch):
    rows = ({"submission_id": f"s{index}", "user_message": "ab"} for index in range(30))
    prompts_df = create_local_dataframe(
        spark, rows, "submission_id string, system_message string, user_message string"
    )
    reflector = CachedModelReflector(
        spark, str(tmp_path), lambda: lambda *_: "first", calls_per_wave=10
    )
    original_upsert = reflector.results.upsert
    monkeypatch.setattr(
        reflector.results, "upsert", lambda df: 1 / (original_upsert(df).number - 2)
    )
    with pytest.raises(ZeroDivisionError):
        reflector(prompts_df)
    results_df = CachedModelReflector(
        spark, str(tmp_path), lambda: lambda *_: "second"
    )(prompts_df)
    reply_counts = dict(results_df.groupBy("reflection").count().collect())
    assert reply_counts["first"] > reply_counts["second"] == 30 - reply_counts["first"]


@pytest.mark.parametrize(("results_per_file", "n_files"), [(1_000, 1), (100, 2)])
def test_tasks_and_files_per_batch_do_not_scale_with_shuffle_partitions(
    spark, tmp_path, with_settings, monkeypatch, results_per_file, n_files
):
    def make_client_with_unique_id():
        client_id = uuid.uuid4().hex
        return lambda *_: client_id

    cores = spark.sparkContext.defaultParallelism
    with_settings({"spark.sql.shuffle.partitions": str(5 * cores)})
    monkeypatch.setattr("feedloom.plans.feedback.RESULTS_PER_FILE", results_per_file)
    reflector = CachedModelReflector(
        spark, str(tmp_path), make_client_with_unique_id, calls_per_wave=200
    )
    assert (
        reflector(make_prompts_df(spark, 400)).where("reflection IS NOT NULL").count()
        == 400
    )
    commits = reflector.results.log.current()
    assert [len(list(Path(commit.folder).glob("*.parquet"))) for commit in commits] == [
        n_files
    ] * 2
    for commit in commits:
        n_clients = (
            reflector.results.read_commit(commit)
            .select("reflection")
            .distinct()
            .count()
        )
        assert cores / 2 < n_clients <= max(cores, n_files)


def test_multi_batch_run_compacts_results_once(spark, tmp_path):
    reflector = CachedModelReflector(
        spark, str(tmp_path), DigestModel, calls_per_wave=5
    )
    reflector.results.compact_every = 2
    assert (
        reflector(make_prompts_df(spark, 30)).where("reflection IS NOT NULL").count()
        == 30
    )
    assert len(list(tmp_path.glob("commit=*-part-*"))) == 6
    assert len(list(tmp_path.glob("commit=*-whole-*"))) == 1


def test_reads_header_longer_than_encoding_sample(spark, tmp_path):
    question = "why " * 50_000
    (tmp_path / "export.csv").write_text(f'"{question}\n",submission_id\nyes,s1')
    export_df = read_export_csv(spark, str(tmp_path), {f"{question}\n": "answer"})
    assert export_df.first().asDict() == {"answer": "yes", "submission_id": "s1"}


def test_ignores_checksum_files_in_spark_written_export(spark, tmp_path):
    export(spark, {}, {}).write.csv(str(tmp_path / "export"), header=True)
    assert sorted(read_export_csv(spark, str(tmp_path / "export")).collect()) == [
        ("s0",),
        ("s1",),
    ]
