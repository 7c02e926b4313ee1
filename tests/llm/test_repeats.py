"""Tests for byte- and word-level substring deduplication against a brute-force reference."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.substring_dedup import remove_repeated_words
from feedloom.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from feedloom.llm.texts import Texts
from tests.compare import collect_by_key
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_overlapping_texts,
    make_random_text,
    with_conflicting_columns,
)

BYTE_FRAGMENTS = [b"\0", b"a", b"\xff", b"aaaaaaaaa", b"abababab"]

PLANS = {
    "one block": {},
    "many blocks": {"block_bytes": 4000},
    "hot minimisers": {"block_bytes": 8000, "hot_pieces": 4},
}


def collect_word_results(deduped_df) -> dict:
    rows = collect_by_key(deduped_df, "doc_id")
    return {
        doc_id: {**row, "text": brute_force.words(row["text"])}
        for doc_id, row in rows.items()
    }


@settings(max_examples=300)
@given(st.lists(st.sampled_from(BYTE_FRAGMENTS)), st.integers(1, 60))
def test_suffix_array_is_sorted_to_requested_depth(parts, depth):
    data = b"".join(parts)
    suffix_array = build_suffix_array(Texts.of(pa.array([data])), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)


def test_suffix_array_is_sorted_across_chunks():
    data = (make_random_text(1, 4000, "ab") * 5).encode()
    suffix_array = build_suffix_array(Texts.of(pa.array([data])), 50)
    assert all(data[a : a + 50] <= data[b : b + 50] for a, b in pairwise(suffix_array))


@pytest.mark.parametrize("plan", PLANS.values(), ids=PLANS)
def test_byte_dedup_matches_brute_force_for_every_plan(spark, plan):
    texts = make_overlapping_texts(1, 80)
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(make_documents_df(spark, texts)), **plan
    )
    assert collect_by_key(deduped_df, "doc_id") == brute_force.find_repeated_bytes(
        texts, 50
    )


@pytest.mark.parametrize("plan", PLANS.values(), ids=PLANS)
def test_word_dedup_matches_brute_force_for_every_plan(spark, plan):
    texts = make_overlapping_texts(2, 80)
    deduped_df = remove_repeated_words(
        with_conflicting_columns(make_documents_df(spark, texts)), **plan
    )
    assert collect_word_results(deduped_df) == brute_force.repeated_words(texts, 20)


@pytest.mark.parametrize("length", [1, 7])
def test_short_windows_match_brute_force(spark, length):
    texts = make_overlapping_texts(3, 10)
    documents_df = make_documents_df(spark, texts)
    byte_results = collect_by_key(remove_repeated_bytes(documents_df, length), "doc_id")
    word_results = collect_word_results(remove_repeated_words(documents_df, length))
    assert byte_results == brute_force.find_repeated_bytes(texts, length)
    assert word_results == brute_force.repeated_words(texts, length)


def test_match_requires_fifty_bytes_from_a_single_earlier_document(spark):
    shared_text = make_random_text(4, 20)[:50]
    unique_text = make_random_text(5, 20)
    texts = {
        1: shared_text[:25],
        2: shared_text[25:],
        3: shared_text,
        4: f"({shared_text[:49]})",
        5: f"<{shared_text}>",
    }
    results = collect_by_key(
        remove_repeated_bytes(
            make_documents_df(spark, {**texts, 6: unique_text + unique_text})
        ),
        "doc_id",
    )
    assert {
        doc_id: row["kept"] for doc_id, row in results.items() if row["n_removed"]
    } == {5: b"<>"}


def test_word_dedup_preserves_whitespace_around_remaining_words(spark):
    texts = {1: "a b c", 2: " x\n\na\tb  c\ny\n z ", 3: "p q r\np q r"}
    results = collect_by_key(
        remove_repeated_words(make_documents_df(spark, texts), 3), "doc_id"
    )
    assert [results[doc_id]["text"] for doc_id in texts] == [
        "a b c",
        " x\n\ny\n z ",
        "p q r\n",
    ]


def test_removes_duplicate_suffix_from_very_long_texts(spark):
    suffix = make_random_text(6, 30)
    documents_df = make_documents_df(
        spark, {n: f"{make_random_text(n, 150_000)}{n}\n{suffix}" for n in (7, 8)}
    )
    byte_results = collect_by_key(
        remove_repeated_bytes(documents_df, block_bytes=500_000), "doc_id"
    )
    word_results = collect_by_key(
        remove_repeated_words(documents_df, block_bytes=500_000), "doc_id"
    )
    assert [byte_results[n]["n_removed"] for n in (7, 8)] == [0, len(suffix) + 1]
    assert [word_results[n]["n_removed"] for n in (7, 8)] == [0, 30]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_null_ids_duplicate_rows_and_empty_input(spark, remove):
    text = make_random_text(9, 40)
    rows = [{"doc_id": doc_id, "text": text} for doc_id in (None, 1, 1, 2)] + [
        {"doc_id": 2}
    ]
    results = collect_by_key(remove(make_documents_df(spark, rows)), "doc_id")
    assert {doc_id: row["n_removed"] > 0 for doc_id, row in results.items()} == {
        1: False,
        2: True,
    }
    assert remove(make_documents_df(spark, [])).isEmpty()


def test_handles_long_highly_repetitive_texts(spark):
    texts = {
        1: "again and again " * 70_000,
        2: "and again again " * 70_000,
        3: "z" * 1_000_000,
    }
    documents_df = make_documents_df(spark, texts)
    byte_results = collect_by_key(
        remove_repeated_bytes(documents_df, block_bytes=200_000), "doc_id"
    )
    word_results = collect_by_key(
        remove_repeated_words(documents_df, block_bytes=200_000), "doc_id"
    )
    assert [byte_results[doc_id]["n_removed"] for doc_id in texts] == [
        0,
        len(texts[2]),
        0,
    ]
    assert [word_results[doc_id]["text"] for doc_id in texts] == [
        "again and again ",
        "",
        texts[3],
    ]
