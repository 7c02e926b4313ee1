"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import pytest

from feedloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.compare import collect_by_key, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_overlapping_texts,
    make_random_text,
    with_conflicting_columns,
)


def make_near_duplicate_clusters() -> dict[int, str | None]:
    """Build clusters with and without their base text, sliding windows, prefixes and edge cases."""
    base_text = make_random_text(1, 150)
    omitted_base_text = make_random_text(2, 150)
    chain_tokens = make_random_text(3, 400).split()
    texts = [
        base_text,
        base_text.upper(),
        *(replace_random_words(base_text, n, n % 5) for n in range(60)),
    ]
    texts += [replace_random_words(omitted_base_text, n, 1 + n % 3) for n in range(40)]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 200, 5)]
    texts += [make_random_text(4, n_words) for n_words in range(1, 45, 2)]
    return {
        **make_overlapping_texts(5, 30),
        **{5000 + (n * 37) % 211: text for n, text in enumerate(texts)},
    }


@pytest.mark.parametrize(
    ("size", "threshold", "plan"),
    [
        (3, 0.9, {}),
        (3, 0.9, {"group_members": 4, "block_bytes": 20_000}),
        (5, 0.8, {"group_members": 1, "block_bytes": 50_000}),
        (1, 0.4, {"group_members": 8}),
    ],
)
def test_components_match_brute_force(spark, size, threshold, plan):
    texts = make_near_duplicate_clusters()
    documents = with_conflicting_columns(make_documents_df(spark, texts))
    components = collect_by_key(
        cluster_near_duplicates(documents, size, threshold, **plan), "doc_id"
    )
    assert components == brute_force.jaccard_components(texts, size, threshold)


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: make_random_text(6, 12),
        2: make_random_text(6, 11),
        3: make_random_text(7, 11),
        4: make_random_text(7, 10),
        5: "É",
        6: "é",
    }
    components = cluster_near_duplicates(
        make_documents_df(spark, texts), 3, 0.9, group_members=1
    )
    sorted_rows = rows_of(components.orderBy("doc_id"))
    assert [row["component_id"] for row in sorted_rows] == [1, 1, 3, 4, 5, 6]


def test_dedup_keeps_one_doc_id_per_cluster_and_compares_full_texts(spark):
    prefix = make_random_text(8, 60_000)
    texts = [
        prefix,
        replace_random_words(prefix, 1, 100),
        f"{prefix} {make_random_text(9, 30_000)}",
        None,
        None,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    documents = make_documents_df(spark, [*rows, *rows[:2], {"text": prefix}])
    documents = with_conflicting_columns(documents).select(
        "text", "doc_id", "component_id", "size"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        0,
        0,
        2,
        3,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
