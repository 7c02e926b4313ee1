"""Tests for the product change log. The null, duplicate and hot-key ids are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedloom.operators.inventory.quarantine import (
    accepted_by_product,
    filter_accepted_rows,
)
from feedloom.queries import feeds, feeds_sql
from tests.builders import DeliveryBuilder, make_feed_row
from tests.compare import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize("copies", [2, 500])
def test_rejected_rows_are_treated_as_absent(spark, tmp_path, copies):
    builder = DeliveryBuilder(tmp_path)
    base_row = make_feed_row(3, price=None)
    # Delivery ids are not in arrival order.
    third_id = builder.deliver(
        "source_a",
        3,
        [make_feed_row(1), make_feed_row(2), base_row | {"description": "New"}],
    )
    builder.deliver(
        "source_a",
        1,
        [make_feed_row(1), make_feed_row(2), base_row, make_feed_row(None)],
    )
    second_id = builder.deliver(
        "source_a",
        2,
        [make_feed_row(1), make_feed_row(None)] * copies
        + [make_feed_row(2, qty=-1), base_row],
    )
    builder.deliver("source_b", 1, [make_feed_row(1)])
    empty_delivery_id = builder.deliver("source_b", 2, [])

    changes_df = feeds.feed_row_changes(spark, builder.path)
    assert_same_rows(
        changes_df, run_duckdb_query(builder.path, feeds_sql.FEED_ROW_CHANGES)
    )
    assert {
        (row.delivery_id, int(row.product_id), row.change)
        for row in changes_df.collect()
    } == {
        (second_id, 1, "removed"),
        (second_id, 2, "removed"),
        (third_id, 1, "added"),
        (third_id, 2, "added"),
        (third_id, 3, "changed"),
        (empty_delivery_id, 1, "removed"),
    }


@pytest.mark.parametrize("flooding_id", ["0", None])
def test_hot_key_is_filtered_before_repartitioning_by_product(
    spark, monkeypatch, flooding_id
):
    id_col = col("id")
    feed_df = spark.range(5_000).select(
        (id_col % 2).alias("delivery_id"),
        when(id_col % 5 > 0, id_col.cast("string"))
        .otherwise(flooding_id)
        .alias("product_id"),
        id_col.alias("qty"),
        lit(1.0).alias("unit_price"),
    )
    max_group_sizes = []
    original_repartition = type(feed_df).repartition

    def repartition_spy(df, *keys):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(feed_df), "repartition", repartition_spy)
    accepted_df = accepted_by_product(feed_df, ["delivery_id"])
    assert max_group_sizes == [1]
    assert_same_rows(accepted_df, filter_accepted_rows(feed_df, ["delivery_id"]))
