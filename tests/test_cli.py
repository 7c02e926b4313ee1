"""Tests for the command-line interface."""

import pytest

from feedloom.cli import main
from feedloom.plans.product_tables import history_table, reporting_table
from feedloom.sinks.tables import VersionedTable
from tests.builders import DeliveryBuilder, make_catalog_record, make_feed_row


def test_refresh_returns_exit_code_and_feeds_product_tables(spark, tmp_path):
    builder = DeliveryBuilder(tmp_path / "tables")
    home = str(tmp_path / "home")
    refresh_command = [
        "refresh",
        "--tables",
        builder.path,
        "--home",
        home,
        "--low-stock-max",
        "9",
    ]
    assert main(refresh_command, spark) == 1
    assert main(["track-products", "--home", home], spark) == 0

    builder.deliver("source_a", 0, [make_feed_row(1)])
    builder.deliver("source_b", 0, [make_feed_row(1)])
    builder.deliver("catalog", 0, [[make_catalog_record(1)]])
    assert main(refresh_command, spark) == 0
    assert main(["track-products", "--home", home], spark) == 0
    [product] = reporting_table(spark, f"{home}/products").read().collect()
    assert (product.availability_status, product.first_cycle_id) == ("low_stock", 2)
    assert history_table(spark, f"{home}/history").read().count() == 1


def test_feedback_loads_model_from_import_path(spark, small_tables, tmp_path):
    model = "feedloom.operators.survey.reflections:DigestModel"
    command = [
        "feedback",
        "--tables",
        small_tables,
        "--home",
        str(tmp_path),
        "--model",
        model,
    ]
    assert main(command, spark) == 0
    assert not VersionedTable(spark, f"{tmp_path}/outbox").read().isEmpty()


def test_stream_writes_results_under_home_directory(spark, small_tables, tmp_path):
    command = [
        "stream",
        "stream_reply_deadlines",
        "--tables",
        small_tables,
        "--home",
        str(tmp_path),
    ]
    assert main(command, spark) == 0
    assert not VersionedTable(spark, f"{tmp_path}/statuses").read().isEmpty()


def test_query_does_not_overwrite_existing_output(spark, small_tables, tmp_path):
    command = [
        "query",
        "file_fingerprints",
        "--tables",
        small_tables,
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(command, spark) == 0
    with pytest.raises(Exception, match="already exists"):
        main(command, spark)
    assert "sha256" in spark.read.parquet(f"{tmp_path}/out").columns
