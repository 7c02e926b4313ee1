"""Tests for apportionment, per-source targets and the resulting data mix."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.mixing import (
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    cyclic_weights,
    apportion_sainte_lague,
)
from tests.compare import collect_by_key, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

MIX_OPTIONS = {
    "weights": cyclic_weights((5, 2, 1)),
    "budget": 1.5,
    "max_epochs": 2,
    "shard_words": 4000,
}


def make_source_documents() -> list[dict]:
    rng = random.Random(1)
    sources = ["B"] * 300 + ["a"] * 3 + ["é"] * 200 + [None] * 40
    rows = [
        {"source": source, "text": make_random_text(n, rng.randrange(200))}
        for n, source in enumerate(sources)
    ]
    rows += [
        {"source": "ö", "text": None},
        {"source": "B", "text": make_random_text(0, 50_000)},
    ]
    return [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any), st.integers(0, 60)
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocation[i] + 1),
            )
        ] += 1
    assert apportion_sainte_lague(np.array(votes), seats).tolist() == allocation


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = np.array([5.0, 2.0, 1.0, 0.0])
    assert allocate_capped_shares(
        weights, np.array([10, 30, 100, 100]), 80
    ).tolist() == [10, 30, 40, 0]
    assert allocate_capped_shares(weights, np.array([1, 2, 3, 100]), 80).tolist() == [
        1,
        2,
        3,
        0,
    ]


def test_source_word_counts_are_within_one_percent_of_targets(spark):
    rows = make_source_documents()
    plan = collect_by_key(
        plan_mix(
            with_conflicting_columns(make_documents_df(spark, rows)), **MIX_OPTIONS
        ),
        "doc_id",
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        plan_row = plan[row["doc_id"]]
        assert plan_row["size"] == len(brute_force.words(row["text"]))
        assert 0 <= plan_row["taken"] <= 2 * plan_row["size"]
        source_sizes[row["source"]] += plan_row["size"]
        sampled_sizes[row["source"]] += plan_row["taken"]
    targets = {source: 2 * source_sizes[source] for source in ("a", "ö", None)}
    remaining_budget = 1.5 * source_sizes.total() - sum(targets.values())
    targets |= {"B": remaining_budget * 5 / 6, "é": remaining_budget / 6}
    assert {row["source"]: row["target"] for row in plan.values()} == pytest.approx(
        targets
    )
    assert {row["source"]: row["source_size"] for row in plan.values()} == source_sizes
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    documents = make_documents_df(spark, make_source_documents())
    plan = collect_by_key(plan_mix(documents, **MIX_OPTIONS), "doc_id")
    assert (
        collect_by_key(plan_mix(documents.repartition(5), **MIX_OPTIONS), "doc_id")
        == plan
    )
    assert collect_by_key(plan_mix(documents, **MIX_OPTIONS, seed=1), "doc_id") != plan


def test_mix_matches_plan_with_duplicate_and_null_ids(spark):
    rows = make_source_documents()
    edge_case_rows = [
        *rows[:50],
        {**rows[60], "text": ""},
        {"text": "no id", "source": "B"},
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows + edge_case_rows)
    )
    mixed = mix_documents(documents, **MIX_OPTIONS)
    words_by_doc = [brute_force.words(row["text"]) for row in rows]
    expected = {
        (row["doc_id"], copy_no): words_by_doc[row["doc_id"]][
            span["start"] : span["end"]
        ]
        for row in rows_of(plan_mix(make_documents_df(spark, rows), **MIX_OPTIONS))
        for copy_no, span in enumerate(row["passes"])
    }
    actual = [
        ((row["doc_id"], row["copy_no"]), brute_force.words(row["text"]))
        for row in rows_of(mixed)
    ]
    assert mixed.columns == [*documents.columns, "copy_no", "taken"]
    assert sorted(actual) == sorted(expected.items())


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(make_documents_df(spark, []), **MIX_OPTIONS).isEmpty()
