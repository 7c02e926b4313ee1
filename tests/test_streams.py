"""Tests that streaming matches batch results regardless of micro-batch boundaries or replays."""

import random
import re
from functools import partial
from pathlib import Path

import pytest

from feedloom.operators.inventory.deliveries import Deliveries
from feedloom.plans.feedback import FeedbackJob, make_replay_reflector
from feedloom.queries import streams, streams_sql
from feedloom.sources.tables import stream_table
from feedloom.streaming.inventory import InventoryStream
from feedloom.streaming.survey import FeedbackStream, ResponseStream
from tests.builders import DeliveryBuilder, add_rows, make_catalog_record, make_feed_row
from tests.compare import assert_same_rows, run_duckdb_query, read_table_rows
from tests.questionnaire import FORM, SETTINGS, make_webhook, make_reply

WEBHOOKS = {"survey_webhooks": ("received_at", "receipt_id")}

# Maps each query to its reference SQL and each input's arrival-order columns; () means any order.
STREAMS = {
    streams.stream_feed_quality: (
        streams_sql.FEED_QUALITY,
        {"feed_a_rows": (), "feed_b_rows": ()},
    ),
    streams.stream_stock_alerts: (
        streams_sql.STOCK_ALERTS,
        {"feed_a_rows": ("line_id",)},
    ),
    streams.stream_survey_responses: (streams_sql.FIRST_RESPONSES, WEBHOOKS),
    streams.survey_feedback_stream: (streams_sql.STREAMED_FEEDBACK, WEBHOOKS),
    streams.stream_survey_daily_scores: (streams_sql.DAILY_SCORES, WEBHOOKS),
    streams.stream_reply_deadlines: (
        streams_sql.REPLY_DEADLINES,
        WEBHOOKS | {"model_replies": ()},
    ),
}


def uncommit_last_batch(stream_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch wrote its output."""
    commits_dir = stream_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMS)
def test_batches_and_restarts_do_not_change_the_result(
    spark, small_tables, tmp_path, query
):
    reference_sql, streamed_tables = STREAMS[query]
    input_dir = tmp_path / "tables"
    stream_dir = tmp_path / "home"
    input_dir.mkdir()
    for table in Path(small_tables).glob("*.parquet"):
        if table.stem not in streamed_tables:
            (input_dir / table.name).symlink_to(table)

    for half in (0, 1):
        for table, sort_columns in streamed_tables.items():
            rows = read_table_rows(small_tables, table)
            random.Random(1).shuffle(rows)
            rows.sort(key=lambda row: [row[name] for name in sort_columns])
            add_rows(
                input_dir,
                table,
                rows[len(rows) // 2 :] if half else rows[: len(rows) // 2],
            )
        if half:
            uncommit_last_batch(stream_dir)
        result_df = query(spark, str(input_dir), str(stream_dir))
    assert_same_rows(result_df, run_duckdb_query(small_tables, reference_sql))


def test_deduplication_keeps_first_readable_receipt_within_and_across_batches(
    spark, tmp_path
):
    # The webhooks are synthetic.
    def make_submission(receipt_id, hour, submission_id):
        return make_webhook(receipt_id, hour, {"submission_id": submission_id})

    first_batch = [
        make_submission(1, 2, "a"),
        make_submission(3, 1, "a"),
        make_submission(2, 1, "a"),
    ]
    add_rows(
        tmp_path,
        "survey_webhooks",
        [make_webhook(0, 0, '{"submission_id": "b"'), *first_batch],
    )
    stream = ResponseStream(spark, str(tmp_path / "home"), FORM)
    webhooks_df = stream_table(
        spark, str(tmp_path), "survey_webhooks", files_per_batch=1
    )
    streaming_query = stream.start(webhooks_df, interval_seconds=1)
    streaming_query.processAllAvailable()
    next_year_batch = [
        make_submission(n, 9000, submission_id)
        for n, submission_id in enumerate("aAb", start=4)
    ]
    add_rows(tmp_path, "survey_webhooks", next_year_batch + first_batch)
    streaming_query.processAllAvailable()
    streaming_query.stop()

    responses_df = stream.responses.read().select("submission_id", "receipt_id")
    assert sorted(responses_df.collect()) == [("A", 5), ("a", 2), ("b", 6)]
    assert [row.receipt_id for row in stream.unreadable.read().collect()] == [0]


def test_invalid_deliveries_are_rejected_and_publishing_is_idempotent(spark, tmp_path):
    builder = DeliveryBuilder(tmp_path / "tables")
    stream_dir = tmp_path / "home"
    stream = InventoryStream(
        spark, str(stream_dir), partial(Deliveries.from_tables, spark, builder.path)
    )

    def run_and_collect_published():
        stream.start(
            stream_table(spark, builder.path, "feed_deliveries")
        ).awaitTermination()
        return [
            (int(row.product_id), row.a_delivery_id)
            for row in stream.published().collect()
        ]

    builder.deliver("source_a", 1, [make_feed_row(1), make_feed_row(2)])
    builder.deliver("source_b", 2, [make_feed_row(1), make_feed_row(2)])
    builder.deliver("catalog", 3, [[make_catalog_record(1)]])
    builder.deliver("source_a", 4, [make_feed_row(1), make_feed_row(1)])
    assert run_and_collect_published() == [(1, 1), (2, 1)]

    uncommit_last_batch(stream_dir)
    builder.deliver("catalog", 5, [[make_catalog_record(3)]])
    assert run_and_collect_published() == [(1, 1), (2, 1)]
    assert len(list((stream_dir / "output").glob("commit=*"))) == 1

    builder.deliver("source_a", 6, [make_feed_row(2)])
    builder.deliver("catalog", 7, [[make_catalog_record(4)], "cut"])
    assert run_and_collect_published() == [(2, 6), (3, 6)]
    assert [
        row.rejection for row in stream.sets().orderBy("delivery_id").collect()
    ] == [
        *["missing_source"] * 2,
        None,
        *["duplicates_a"] * 2,
        None,
        "bad_response",
    ]


def test_late_reply_queues_exactly_one_email_without_new_webhook(spark, tmp_path):
    # The email address and replies are synthetic.
    payloads = [
        {"submission_id": submission_id, "respondent_email": "owner@firm.example"}
        for submission_id in "ab"
    ]
    add_rows(
        tmp_path,
        "survey_webhooks",
        [make_webhook(n, 0, body) for n, body in enumerate(payloads)],
    )
    stream_dir = tmp_path / "home"
    job = FeedbackJob(
        spark, str(stream_dir), SETTINGS, make_replay_reflector(spark, str(tmp_path))
    )

    def run_and_collect_queued_ids(*replies):
        add_rows(tmp_path, "model_replies", list(replies))
        webhooks_df = stream_table(spark, str(tmp_path), "survey_webhooks")
        FeedbackStream(job).start(webhooks_df).awaitTermination()
        return sorted(row.submission_id for row in job.outbox.read().collect())

    assert (
        run_and_collect_queued_ids(make_reply(1, "a", "Uno"))
        == run_and_collect_queued_ids()
        == ["a"]
    )
    assert run_and_collect_queued_ids(make_reply(2, "b", "Due")) == ["a", "b"]
    uncommit_last_batch(stream_dir)
    assert run_and_collect_queued_ids() == ["a", "b"]
    assert job.held().isEmpty()
    assert any((stream_dir / "checkpoint" / "state").rglob("*.changelog"))


def test_reply_lookup_prunes_document_column(spark, tmp_path, capsys):
    # The webhook is synthetic.
    add_rows(tmp_path, "survey_webhooks", [make_webhook(1, 0, {"submission_id": "a"})])
    add_rows(tmp_path, "model_replies", [])

    def explain_and_reflect(prompts_df):
        prompts_df.select("submission_id").explain()
        return make_replay_reflector(spark, str(tmp_path))(prompts_df)

    stream = FeedbackStream(
        FeedbackJob(spark, str(tmp_path / "home"), SETTINGS, explain_and_reflect)
    )
    stream.start(
        stream_table(spark, str(tmp_path), "survey_webhooks")
    ).awaitTermination()
    [scanned_columns] = re.findall(
        r"InMemoryTableScan \[(.*?)\]", capsys.readouterr().out
    )
    assert "document" not in scanned_columns


def test_recipient_comes_from_first_receipt_even_when_missing(spark, tmp_path):
    # The webhooks, email addresses and replies are synthetic.
    valid_email = "owner@firm.example"
    addresses = {
        "a": (f" {valid_email} ", None),
        "b": (None, valid_email),
        "c": ("", valid_email),
        "d": ([], valid_email),
    }
    webhooks = [
        make_webhook(
            10 * n - hour,
            hour,
            {"submission_id": submission_id, "respondent_email": address},
        )
        for n, submission_id in enumerate(addresses, start=1)
        for hour, address in enumerate(addresses[submission_id])
    ]
    add_rows(
        tmp_path,
        "survey_webhooks",
        [*webhooks, *webhooks, make_webhook(1, 0, None), make_webhook(2, 0, "")],
    )
    add_rows(
        tmp_path,
        "model_replies",
        [
            make_reply(n, submission_id, "Uno")
            for n, submission_id in enumerate(addresses)
        ],
    )
    job = FeedbackJob(
        spark,
        str(tmp_path / "home"),
        SETTINGS,
        make_replay_reflector(spark, str(tmp_path)),
    )
    stream = FeedbackStream(job)
    stream.start(
        stream_table(spark, str(tmp_path), "survey_webhooks")
    ).awaitTermination()

    assert job.outbox.read().select("submission_id", "recipient").collect() == [
        ("a", valid_email)
    ]
    held_df = job.held().select("submission_id", "status", "reflection")
    assert sorted(held_df.collect()) == [
        (submission_id, "no_recipient", None) for submission_id in "bcd"
    ]
    assert sorted(row.receipt_id for row in stream.unreadable.read().collect()) == [
        1,
        2,
    ]


@pytest.mark.parametrize(
    "query", [streams.survey_feedback_stream, streams.stream_survey_daily_scores]
)
def test_backlog_is_committed_in_chunks(
    spark, small_tables, tmp_path, monkeypatch, query
):
    n_webhooks = len(read_table_rows(small_tables, "survey_webhooks"))
    monkeypatch.setattr(
        "feedloom.streaming.survey.CALLS_PER_SLICE", n_webhooks // 3 + 1
    )
    result_df = query(spark, small_tables, str(tmp_path))
    assert_same_rows(result_df, run_duckdb_query(small_tables, STREAMS[query][0]))
    assert any(tmp_path.glob("*/commit=000000000002-*"))
