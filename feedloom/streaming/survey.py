"""Streaming jobs over the form's webhook receipts.

Late submissions are always accepted and duplicates always dropped, so there is no watermark: the
RocksDB state store keeps a few bytes for every submission id.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    min_by,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.times import seconds_between, utc_date
from feedloom.operators.groups import join_null_safe, union_all
from feedloom.operators.survey.reflections import filter_usable_replies
from feedloom.operators.survey.scoring import is_in_range
from feedloom.plans.feedback import FeedbackJob
from feedloom.session import materialize_partitions
from feedloom.sinks.tables import UpsertTable, VersionedTable
from feedloom.sources.form import SCORE_MAXIMA, Form, flatten_submissions
from feedloom.sources.webhooks import (
    EMAIL_FIELD,
    RECEIPT_ORDER,
    extract_survey_fields,
    parse_payloads,
    extract_respondent_email,
    select_unreadable_payloads,
)
from feedloom.streaming.runner import cached, start_stream, upsert_into

# A backlog is committed in time slices of about this many receipts, or more once at MAX_SLICES.
CALLS_PER_SLICE = 1_000_000
MAX_SLICES = 1_000


class WebhookStream(ABC):
    """Processes each submission exactly once and quarantines invalid payloads in ``unreadable``.

    The state store counts each submission's receipts. A submission is new if all of them are in
    the current batch, in which case the earliest is kept. ``dropDuplicates`` would keep an
    arbitrary receipt from the batch, and would shuffle every duplicate of an id to the same task.

    The respondent's email is carried as a separate column, so that finding eligible recipients
    does not read, sort and unpack the documents a second time.
    """

    def __init__(self, spark: SparkSession, home: str, form: Form):
        self.home = home
        self.form = form
        self.unreadable = VersionedTable(spark, f"{home}/unreadable")

    @abstractmethod
    def take(self, submissions: DataFrame, commit_number: int) -> None:
        """Process a batch of new submissions and commit the results under ``commit_number``."""

    def has_other_work(self) -> bool:
        """Return whether a batch with no receipts still needs to be processed."""
        return False

    def start(
        self, webhooks: DataFrame, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of webhook receipts."""
        return start_stream(
            self._events(webhooks), self._handle, self.home, interval_seconds
        )

    def _events(self, webhooks: DataFrame) -> DataFrame:
        unreadable_payload = when(col("submission_id").isNull(), col("payload"))
        receipts = parse_payloads(webhooks).withColumn("payload", unreadable_payload)
        counts = receipts.groupBy("submission_id").agg(
            count("*").alias("receipts_so_far")
        )
        return union_all(
            [receipts.withColumn(EMAIL_FIELD, extract_respondent_email()), counts]
        )

    def _handle(self, receipts_and_counts: DataFrame, batch_id: int) -> None:
        is_receipt = col("receipt_id").isNotNull()
        sort_key = when(is_receipt, struct(*RECEIPT_ORDER))
        first_receipts = (
            receipts_and_counts.where(col("submission_id").isNotNull())
            .groupBy("submission_id")
            .agg(
                min_by(struct(*RECEIPT_ORDER, "document"), sort_key).alias("first"),
                min_by(EMAIL_FIELD, sort_key).alias(EMAIL_FIELD),
                (count_if(is_receipt) == F.max("receipts_so_far")).alias("is_new"),
            )
            .where("is_new")
            .select("submission_id", EMAIL_FIELD, "first.*")
        )
        receipts = receipts_and_counts.where(is_receipt)
        epoch_seconds = unix_seconds("received_at")
        with cached(receipts_and_counts, eager=False):
            n_receipts, start, end = receipts.agg(
                count("*"), F.min(epoch_seconds), F.max(epoch_seconds) + 1
            ).first()
            if batch_id and not n_receipts and not self.has_other_work():
                return
            self.unreadable.append(select_unreadable_payloads(receipts), batch_id)
            n_slices = min(math.ceil(n_receipts / CALLS_PER_SLICE), MAX_SLICES)
            slices = [first_receipts]
            if n_slices > 1:
                slice_index = floor((epoch_seconds - start) * n_slices / (end - start))
                slices = materialize_partitions(first_receipts, slice_index, n_slices)
            for commit_number, slice_df in enumerate(
                slices, start=batch_id * MAX_SLICES
            ):
                self.take(
                    extract_survey_fields(slice_df, self.form, extracted=[EMAIL_FIELD]),
                    commit_number,
                )


class ResponseStream(WebhookStream):
    """Appends the fields of every submission to ``responses``."""

    def __init__(self, spark: SparkSession, home: str, form: Form):
        super().__init__(spark, home, form)
        self.responses = VersionedTable(spark, f"{home}/responses")

    def take(self, submissions: DataFrame, commit_number: int) -> None:
        """Append the flattened submissions to ``responses``."""
        self.responses.append(
            flatten_submissions(submissions, "receipt_id", "received_at"), commit_number
        )


class FeedbackStream(WebhookStream):
    """Runs a ``FeedbackJob`` on every submission. Only this stream may use the job's directory.

    Submissions awaiting a reflection are retried in every batch. A rate source triggers a batch
    on startup and at every interval, even when no webhook has arrived.
    """

    def __init__(self, job: FeedbackJob):
        super().__init__(job.spark, job.home, job.settings.form)
        self.job = job

    def take(self, submissions: DataFrame, commit_number: int) -> None:
        """Score the batch, build its prompts and queue the feedback."""
        self.job.answer(submissions, commit_number, self.job.waiting())

    def has_other_work(self) -> bool:
        """Return whether the last batch was interrupted or a pending reflection has arrived."""
        submissions_commit = self.job.submissions.log.latest()
        outbox_commit = self.job.outbox.log.latest()
        if not outbox_commit or outbox_commit.number != submissions_commit.number:
            return True
        if (pending := self.job.waiting()) is None:
            return False
        return not self.job.reflector(pending).dropna(subset="reflection").isEmpty()

    def _events(self, webhooks: DataFrame) -> DataFrame:
        rate_reader = self.job.spark.readStream.format("rate-micro-batch")
        heartbeats = rate_reader.load(rowsPerBatch=1, numPartitions=1).select()
        return union_all([super()._events(webhooks), heartbeats])


class DailyScoreStream(WebhookStream):
    """Maintains submission counts and mean form-supplied scores per day and sector."""

    KEYS = ("survey_day", "sector")

    def __init__(
        self, spark: SparkSession, home: str, form: Form, late_after_seconds: int = 3600
    ):
        super().__init__(spark, home, form)
        self.late_after_seconds = late_after_seconds
        self._totals = UpsertTable(spark, f"{home}/totals", self.KEYS)

    def take(self, submissions: DataFrame, commit_number: int) -> None:
        """Aggregate the batch by day and sector, and add it to the running totals."""
        delay = seconds_between(col("submitted_at"), col("received_at"))
        metrics = {
            "submissions": lit(1),
            "late_submissions": delay > self.late_after_seconds,
        }
        for score in SCORE_MAXIMA:
            metrics[f"{score}_count"] = is_in_range(score)
            metrics[f"{score}_sum"] = when(is_in_range(score), col(score))
        day = utc_date(coalesce("submitted_at", "received_at"))
        sums = submissions.groupBy(day.alias("survey_day"), "sector").agg(
            *(
                zeroifnull(F.sum(expr.cast("int"))).alias(name)
                for name, expr in metrics.items()
            )
        )
        if self._totals.exists():
            stored = self._totals.read().select(
                *self.KEYS, struct(*metrics).alias("stored")
            )
            updated = {
                name: col(name) + zeroifnull(col("stored")[name]) for name in metrics
            }
            sums = (
                join_null_safe(sums, stored, self.KEYS, "left")
                .withColumns(updated)
                .drop("stored")
            )
        self._totals.upsert(sums, commit_number)

    def figures(self) -> DataFrame:
        """Return the current counts and mean scores per day and sector."""
        means = (
            try_divide(f"{score}_sum", f"{score}_count").alias(f"mean_{score}")
            for score in SCORE_MAXIMA
        )
        return self._totals.read().select(
            *self.KEYS, "submissions", "late_submissions", *means
        )


class ReplyDeadlineStream:
    """Tracks in ``statuses`` whether each submission's reflection is on time, late or missing.

    Webhooks and replies can arrive in either order with unbounded delay. A stream-stream outer
    join would need a watermark, so the streams are unioned and the earliest timestamp from each
    is kept per submission.
    """

    def __init__(self, spark: SparkSession, home: str, deadline_seconds: int = 900):
        self.home = home
        self.deadline_seconds = deadline_seconds
        self.statuses = UpsertTable(spark, f"{home}/statuses", ["submission_id"])

    def start(
        self,
        webhooks: DataFrame,
        replies: DataFrame,
        interval_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of webhook receipts and a stream of model replies."""
        events = union_all(
            [
                parse_payloads(webhooks).select("submission_id", "received_at"),
                filter_usable_replies(replies).select("submission_id", "replied_at"),
            ]
        )
        wait_seconds = seconds_between(col("received_at"), col("replied_at"))
        status = (
            when(wait_seconds.isNull(), "missing")
            .when(wait_seconds > self.deadline_seconds, "late")
            .otherwise("on_time")
        )
        updates = (
            events.groupBy("submission_id")
            .agg(
                *(
                    F.min(time_col).alias(time_col)
                    for time_col in ("received_at", "replied_at")
                )
            )
            .dropna(subset=["submission_id", "received_at"])
            .withColumns({"wait_seconds": wait_seconds, "status": status})
        )
        return start_stream(
            updates, upsert_into(self.statuses), self.home, interval_seconds
        )
