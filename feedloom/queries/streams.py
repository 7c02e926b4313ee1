"""Entry points that run the streaming jobs on the data available in their source tables.

When rerun with the same ``home`` directory, a job processes only files added since its last run.
If ``interval`` is set, the job keeps running and polls for new files every ``interval`` seconds.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.inventory.deliveries import Deliveries
from feedloom.plans.feedback import FeedbackJob, make_replay_reflector
from feedloom.session import new_work_path
from feedloom.sources.form import FeedbackSettings, Form
from feedloom.sources.tables import FEED_TABLES, stream_table
from feedloom.streaming.feeds import FeedQualityStream, StockAlertStream
from feedloom.streaming.inventory import InventoryStream
from feedloom.streaming.survey import (
    DailyScoreStream,
    FeedbackStream,
    ReplyDeadlineStream,
    ResponseStream,
)

# Applies only to order-independent streams. Order-sensitive streams read a backlog in one
# micro-batch, because file timestamps do not reflect row order. The webhook streams then process
# that batch in time slices.
FILES_PER_BATCH = 1_000


def stream_inventory_refresh(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Republish as deliveries arrive, rejecting invalid ones, and return the final inventory."""
    return _inventory_stream(spark, tables_dir, home, interval).published()


def stream_delivery_sets(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Return the delivery set after each arrival, with its rejection reason, if any."""
    return _inventory_stream(spark, tables_dir, home, interval).sets()


def stream_feed_quality(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Return running counts of lines and defects per delivery and supplier."""
    stream = FeedQualityStream(spark, home or new_work_path(spark, "feed-quality"))
    read_stream = partial(
        stream_table, spark, tables_dir, files_per_batch=FILES_PER_BATCH
    )
    feed_dfs = {feed: read_stream(table) for feed, table in FEED_TABLES.items()}
    stream.start(feed_dfs, interval).awaitTermination()
    return stream.counts.read()


def stream_stock_alerts(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Return an alert for each feed A line that changes a product's availability."""
    stream = StockAlertStream(spark, home or new_work_path(spark, "stock-alerts"))
    stream.start(
        stream_table(spark, tables_dir, "feed_a_rows"), interval
    ).awaitTermination()
    return stream.alerts.read()


def stream_survey_responses(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Return deduplicated submissions, keeping the first parseable webhook call for each."""
    form = Form.from_tables(spark, tables_dir)
    stream = ResponseStream(spark, home or new_work_path(spark, "responses"), form)
    stream.start(
        stream_table(spark, tables_dir, "survey_webhooks"), interval
    ).awaitTermination()
    return stream.responses.read()


def survey_feedback_stream(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Queue one email per submission as its webhook arrives and return each submission's status."""
    job = FeedbackJob(
        spark,
        home or new_work_path(spark, "feedback-stream"),
        FeedbackSettings.from_tables(spark, tables_dir),
        make_replay_reflector(spark, tables_dir),
    )
    stream = FeedbackStream(job)
    stream.start(
        stream_table(spark, tables_dir, "survey_webhooks"), interval
    ).awaitTermination()
    return job.results()


def stream_survey_daily_scores(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Return submission counts and mean scores by event date and sector, including late data."""
    form = Form.from_tables(spark, tables_dir)
    stream = DailyScoreStream(spark, home or new_work_path(spark, "daily-scores"), form)
    stream.start(
        stream_table(spark, tables_dir, "survey_webhooks"), interval
    ).awaitTermination()
    return stream.figures()


def stream_reply_deadlines(
    spark: SparkSession,
    tables_dir: str,
    home: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Classify the model's reply to each submission as on time, late or missing."""
    stream = ReplyDeadlineStream(spark, home or new_work_path(spark, "reply-deadlines"))
    read_stream = partial(
        stream_table, spark, tables_dir, files_per_batch=FILES_PER_BATCH
    )
    stream.start(
        read_stream("survey_webhooks"), read_stream("model_replies"), interval
    ).awaitTermination()
    return stream.statuses.read()


def _inventory_stream(
    spark: SparkSession, tables_dir: str, home: str | None, interval: int | None
) -> InventoryStream:
    load_deliveries = partial(Deliveries.from_tables, spark, tables_dir)
    stream = InventoryStream(
        spark, home or new_work_path(spark, "inventory-stream"), load_deliveries
    )
    stream.start(
        stream_table(spark, tables_dir, "feed_deliveries"), interval
    ).awaitTermination()
    return stream
