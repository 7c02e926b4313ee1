"""Tests for document quality metrics, rule thresholds, and host-level filtering."""

import random

from feedloom.llm.quality_rules import drop_low_quality, judge_quality
from tests.compare import collect_by_key, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_overlapping_texts,
    make_random_text,
    with_conflicting_columns,
)


def make_host_documents(
    counts_by_host: dict[str | None, tuple[int, int]],
) -> list[dict]:
    """Build document rows from each host's (too short, valid) document counts."""
    rows = [
        {"source": host, "text": make_random_text(i, 3 if i < n_short else 30)}
        for host, (n_short, n_valid) in counts_by_host.items()
        for i in range(n_short + n_valid)
    ]
    return [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    tokens = ["a ", "b ", "a\n", "\n", "#|< ", "🙂\r\n"]
    texts = make_overlapping_texts(1, 20) | {
        2000 + n: "".join(rng.choices(tokens, k=n)) for n in range(150)
    }
    texts[3000] = f"{make_random_text(2, 100_000)} {make_random_text(2, 7)}"
    results = collect_by_key(
        judge_quality(with_conflicting_columns(make_documents_df(spark, texts))),
        "doc_id",
    )
    for doc_id, text in texts.items():
        expected = brute_force.quality_counts(text)
        assert {name: results[doc_id][name] for name in expected} == expected
        assert not (results[doc_id]["base_failed"] and results[doc_id]["kept"])


def test_rule_thresholds_are_inclusive(spark):
    phrase = make_random_text(3, 5)
    cases = {
        make_random_text(4, 10): "",
        make_random_text(4, 9): "few_words",
        f"{phrase} {make_random_text(5, 40)} {phrase}": "",
        f"{phrase} {make_random_text(5, 39)} {phrase}": "repeated_words",
        make_random_text(6, 20) + "#" * 5: "",
        make_random_text(6, 20) + "#" * 6: "symbols",
        make_random_text(7, 20) + "\nmenu" * 3: "",
        make_random_text(7, 20) + "\nmenu" * 4: "repeated_lines",
        " ".join("abcdefghijkl"): "word_length",
    }
    results = collect_by_key(
        judge_quality(make_documents_df(spark, dict(enumerate(cases)))), "doc_id"
    )
    assert [results[doc_id]["failed_rules"] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert all(row["kept"] == (not row["failed_rules"]) for row in results.values())


def test_host_filter_drops_valid_documents_from_spam_host_but_not_small_host(spark):
    typical_hosts = {f"host{i}": (i % 4, 20) for i in range(20)}
    rows = make_host_documents(
        {**typical_hosts, "spam": (80, 20), "small": (2, 1), None: (30, 1)}
    )
    results = rows_of(
        judge_quality(make_documents_df(spark, rows)).where("n_words > 3")
    )
    rates = {row["host"]: row["host_failure_rate"] for row in results}
    assert {row["host"] for row in results if not row["kept"]} == {"spam"}
    assert (
        0 < rates["host0"] < rates["host3"] < rates["small"] < 0.5 < rates["spam"] < 0.8
    )
    assert rates[None] is None


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    rows = make_host_documents({"host": (1, 3)})
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[1], {"text": make_random_text(1, 30)}])
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 1, 2, 3]
    assert judge_quality(documents_df).count() == 6


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(make_documents_df(spark, [])).isEmpty()
