"""Tests for the skew-aware operators against brute-force reference results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from feedloom.operators import groups
from feedloom.operators.components import connected_components
from feedloom.operators.groups import (
    broadcast_if_small,
    first_per_key,
    join_null_safe,
    skew_aware_join,
    with_group_aggregates,
)
from feedloom.operators.ordering import (
    with_position,
    with_previous,
    with_running_totals,
)
from feedloom.operators.similarity import find_similar_sets
from feedloom.session import create_local_dataframe
from tests.compare import assert_same_rows, collect_by_key, rows_of


@pytest.fixture(scope="module")
def skewed():
    """Return rows with a hot key (about half the rows), a null key and sparse, signed positions."""
    rng = random.Random(3)
    keys = rng.choices(["hot", "a", "b", None], [3, 1, 1, 1], k=300)
    positions = sorted(rng.sample(range(-500, 2000), 300))
    return [
        {"key": k, "place": p, "value": rng.randrange(9)}
        for k, p in zip(keys, positions)
    ]


@pytest.fixture(scope="module")
def shuffled(spark, skewed):
    rows = random.Random(4).sample(skewed, len(skewed))
    return create_local_dataframe(spark, rows, "key string, place long, value long")


def test_running_totals_and_previous_rows_span_block_boundaries(skewed, shuffled):
    totals_df = with_running_totals(
        shuffled, ["key"], ["place"], {"total": col("value")}, 4
    )
    actual = collect_by_key(
        with_previous(totals_df, ["key"], ["place"], ["place"], 4), "place"
    )
    assert len(actual) == len(skewed)
    for row in skewed:
        preceding = [
            r for r in skewed if r["key"] == row["key"] and r["place"] < row["place"]
        ]
        total = row["value"] + sum(r["value"] for r in preceding)
        previous = {"place": preceding[-1]["place"]} if preceding else None
        assert actual[row["place"]] == row | {"total": total, "previous": previous}


def test_positions_follow_sort_order(with_settings, skewed, shuffled):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_df = with_position(shuffled, [desc("value"), "place"])
    assert indexed_df.select(spark_partition_id()).distinct().count() > 1
    expected = sorted(skewed, key=lambda row: -row["value"])
    assert rows_of(indexed_df.orderBy("position").drop("position")) == expected


def test_group_aggregates_are_added_to_all_rows_and_hot_key_stays_distributed(
    with_settings, skewed, shuffled
):
    with_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    totals_df = with_group_aggregates(
        shuffled, ["key"], {"total": (F.sum, col("value"))}, ["place"]
    )
    rows = rows_of(totals_df.withColumn("task", spark_partition_id()))
    assert len(rows) == len(skewed)
    for row in rows:
        assert row["total"] == (
            row["key"] and sum(r["value"] for r in skewed if r["key"] == row["key"])
        )
    assert len({row["task"] for row in rows if row["key"] == "hot"}) == 8


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(100, False), (100_000, True)])
def test_broadcasts_only_within_size_limit(
    with_settings, capsys, shuffled, max_bytes, is_broadcast
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled.join(broadcast_if_small(shuffled, max_bytes), "place").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_deduplication_and_join_are_null_safe(skewed, shuffled):
    deduplicated_df = first_per_key(shuffled, ["key"], ["place"])
    assert collect_by_key(deduplicated_df, "key") == {
        row["key"]: row for row in reversed(skewed)
    }
    assert join_null_safe(
        shuffled.select("key"), deduplicated_df, ["key"]
    ).count() == len(skewed)


def test_connected_components_handles_long_chains_and_large_stars(spark, with_settings):
    # Tiny batches with no state kept between them leave nearly all the work to the iterations.
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    nodes = random.Random(5).sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += [*itertools.pairwise(ring + ring), (2000, 2000)]
    edges_df = create_local_dataframe(
        spark, ({"a": a, "b": b} for a, b in edges), "a long, b long"
    )
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert sorted(connected_components(edges_df, local_nodes=1).collect()) == sorted(
        expected
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)
    assert connected_components(edges_df.limit(0)).isEmpty()


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(6)
    rows = [
        {"is_left": is_left, "block": "x", "words": words}
        for is_left in (True, False)
        for words in ([], None)
    ]
    for size in (2, 3, 5, 8, 20, 30, 150, 200):
        vocabulary = [f"w{n}" for n in rng.sample(range(size * 2), size)]
        for _ in range(30):
            words = rng.choices(vocabulary, k=rng.randint(size, size * 3))
            blocking_key = rng.choice(["x", "x", "x", "y", None])
            rows.append(
                {"is_left": rng.random() < 0.5, "block": blocking_key, "words": words}
            )
    rows = [row | {"id": row_id} for row_id, row in enumerate(rows)]

    expected = []
    for left, right in itertools.permutations(
        [r for r in rows if r["block"] and r["words"]], 2
    ):
        a, b = set(left["words"]), set(right["words"])
        is_candidate = (
            left["is_left"] and not right["is_left"] and left["block"] == right["block"]
        )
        if is_candidate and len(a & b) / len(a | b) >= threshold:
            expected.append((left["id"], right["id"], len(a & b) / len(a | b)))
    sets_df = create_local_dataframe(
        spark, rows, "id long, is_left boolean, block string, words array<string>"
    )
    assert len(expected) > 50
    assert sorted(find_similar_sets(sets_df, threshold).collect()) == expected


def test_similarity_join_distributes_duplicate_set_pairs_across_partitions(spark):
    sets_df = spark.range(4000).selectExpr(
        "*", "id < 2000 is_left", "1 block", "array('x') words"
    )
    pairs_df = find_similar_sets(sets_df, 0.8).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 4_000_000
    assert max(partition_sizes) < 1_000_000


@pytest.fixture
def labels(spark):
    entries = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    rows = ({"key": key, "label": label} for key, label in entries)
    return create_local_dataframe(spark, rows, "key string, label int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_broadcast_and_salted_joins_return_same_rows(
    shuffled, labels, monkeypatch, how
):
    expected = rows_of(join_null_safe(shuffled, labels, ["key"], how))
    assert_same_rows(
        skew_aware_join(shuffled, labels, ["key"], ["place"], how), expected
    )
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "PART_ROWS", 10)
    monkeypatch.setattr(groups, "MAX_CROWDED_KEYS", 4)
    assert_same_rows(
        skew_aware_join(shuffled, labels, ["key"], ["place"], how), expected
    )


def test_salted_join_distributes_hot_key_across_partitions(
    shuffled, labels, monkeypatch, with_settings
):
    with_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "PART_ROWS", 3)
    joined_df = skew_aware_join(shuffled, labels, ["key"], ["place"]).select(
        "key", spark_partition_id()
    )
    partition_ids = [
        partition_id for key, partition_id in joined_df.collect() if key == "hot"
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3
