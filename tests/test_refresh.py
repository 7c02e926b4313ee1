"""Tests for the scheduled refresh from tables and files. The invalid inputs are synthetic."""

import csv
import io
import json
import os
import re
import shutil
import threading
from pathlib import Path

import pytest

from feedloom.operators.inventory.changes import delivery_fingerprints
from feedloom.operators.inventory.deliveries import Deliveries
from feedloom.sources.tables import read_table
from tests.builders import (
    DeliveryBuilder,
    at_hour,
    make_catalog_record,
    make_feed_row,
    responses,
)
from tests.compare import collect_by_key, rows_of


def test_digests_depend_on_order_and_nulls_but_not_on_line_ids_or_pagination(
    spark, tmp_path
):
    row_1, row_2 = make_feed_row(1), make_feed_row(2)
    equivalence_groups = {
        "source_a": [
            [[row_1, row_2, row_1], [row_1, row_2, row_1]],
            *(
                [rows]
                for rows in ([row_1, row_1, row_2], [row_2, row_1, row_1], [row_2], [])
            ),
            *([[row_1 | extra]] for extra in ({}, {"unused_1": ""}, {"unused_2": ""})),
        ],
        "catalog": [
            [[[1, 2, 3]], [[1], [], {"products": [2, 3.0]}], [[1, 2], "cut", [3]]],
            [[[1], [3, 2]]],
            [[], [[]]],
        ],
    }
    builder = DeliveryBuilder(tmp_path)
    delivery_ids = {
        source: [
            [builder.deliver(source, 0, content) for content in group]
            for group in groups
        ]
        for source, groups in equivalence_groups.items()
    }
    fingerprints = collect_by_key(
        delivery_fingerprints(Deliveries.from_tables(spark, builder.path)),
        "delivery_id",
    )
    for groups in delivery_ids.values():
        digests = [
            {fingerprints[delivery_id]["content_digest"] for delivery_id in group}
            for group in groups
        ]
        assert [len(group) for group in digests] == [1] * len(groups)
        assert len(set.union(*digests)) == len(groups)


def make_hourly_deliveries(folder: Path, hours: range) -> DeliveryBuilder:
    """Create deliveries for a single product whose feed A quantity increases by one each hour."""
    builder = DeliveryBuilder(folder)
    builder.deliver("source_b", 0, [make_feed_row(1)])
    builder.deliver("catalog", 0, [[make_catalog_record(1)]])
    for hour in hours:
        builder.deliver("source_a", hour, [make_feed_row(1, qty=hour)])
    builder.schedule(hours)
    return builder
