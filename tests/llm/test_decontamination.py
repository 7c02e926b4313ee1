"""Tests for sequence alignment and benchmark contamination detection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.alignment import align
from feedloom.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contamination,
)
from feedloom.session import create_local_dataframe
from tests.compare import collect_by_key, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def make_benchmark_df(spark, items: list[tuple]):
    rows = ({"item_id": item_id, "text": text} for item_id, text in items)
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id long, text string")
    )


def embed_in_random_text(passage: str, seed: int) -> str:
    return f"{make_random_text(1000 + seed, 60)} é {passage} {make_random_text(2000 + seed, 60)}"


@settings(max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(-15, 15), st.integers(0, 30))
def test_banded_alignment_score_matches_brute_force(
    pattern, text, min_diagonal, band_width
):
    alignment = align(
        np.array(pattern), np.array(text), min_diagonal, min_diagonal + band_width
    )
    assert alignment.score == brute_force.local_alignment_score(
        pattern, text, min_diagonal, min_diagonal + band_width
    )
    assert [pattern[i] for i in alignment.in_pattern] == [
        text[j] for j in alignment.in_text
    ]


def test_flags_exact_reformatted_and_edited_copies_but_not_short_quotes(spark):
    item = make_random_text(1, 40)
    words = item.split()
    leaks = [
        item,
        "“" + "”,\n“".join(words).upper() + "”",
        replace_random_words(item, 1, 8),
        " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
        " ".join([*words[:10], make_random_text(2, 6), *words[10:25], *words[29:]]),
        " ".join(words[:20]),
        f"{make_random_text(3, 100_000)} {item}",
        " ".join(words[5:18]),
    ]
    clean = [" ".join(words[:12]), " ".join(reversed(words)), "too short"]
    texts = dict(
        enumerate(
            [embed_in_random_text(text, n) for n, text in enumerate(leaks + clean)]
            + EDGE_CASE_TEXTS
        )
    )
    benchmark = make_benchmark_df(
        spark, [(8, item), (7, item), (1, None), (2, ""), (3, "too short")]
    )
    documents = with_conflicting_columns(make_documents_df(spark, texts))
    flags = collect_by_key(flag_contamination(documents, benchmark), "doc_id")
    assert [flags[doc_id]["contaminated"] for doc_id in texts] == [
        doc_id < len(leaks) for doc_id in texts
    ]
    assert {(row["item_id"], row["n_items"]) for row in flags.values()} == {
        (7, 1),
        (None, 0),
    }
    assert texts[0][flags[0]["span_start"] : flags[0]["span_end"]] == item
    assert [flags[doc_id]["score"] for doc_id in (0, 1, 4, 5)] == [
        1,
        1,
        (2 * 36 - 6 - 4) / 80,
        0.5,
    ]


def test_matches_widely_copied_items_but_ignores_common_phrases(spark):
    common_phrase = make_random_text(4, 8)
    popular_item = make_random_text(5, 30)
    boilerplate = make_random_text(6, 18)
    items = [
        (n, f"{common_phrase} {make_random_text(10 + n, 30)}") for n in range(20)
    ] + [(None, popular_item)]
    items.append((50, f"{boilerplate} {make_random_text(7, 22)}"))
    passages = (
        [replace_random_words(popular_item, 1, 3)] * 60
        + [f"{common_phrase} {boilerplate}"] * 60
        + [items[4][1]]
    )
    texts = {
        doc_id: embed_in_random_text(passage, doc_id)
        for doc_id, passage in enumerate(passages)
    }
    matches = rows_of(
        find_benchmark_matches(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    expected = [(doc_id, None) for doc_id in range(60)] + [
        (doc_id, 50) for doc_id in range(60, 120)
    ]
    expected.append((120, 4))
    assert sorted((row["doc_id"], row["item_id"]) for row in matches) == expected


@pytest.mark.parametrize("n_documents", [21, 1000])
def test_matches_edited_items_regardless_of_document_count(spark, n_documents):
    items = [(1, make_random_text(1, 40)), (2, make_random_text(2, 40))]
    same_context_leak, varied_context_leak = (
        " ".join("other" if i % 4 == 3 else word for i, word in enumerate(text.split()))
        for _, text in items
    )
    texts = [embed_in_random_text(same_context_leak, 0)] * n_documents + [
        embed_in_random_text(varied_context_leak, n) for n in range(n_documents)
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, dict(enumerate(texts))),
        make_benchmark_df(spark, items),
    )
    expected = [
        (doc_id, 1 + doc_id // n_documents, (2 * 30 - 9) / 80)
        for doc_id in range(len(texts))
    ]
    assert sorted(matches.select("doc_id", "item_id", "score").collect()) == expected


@pytest.mark.parametrize("n_copies", [1, 21])
def test_duplicate_documents_do_not_affect_excerpt_matching(spark, n_copies):
    items = [(n, make_random_text(n, 50)) for n in range(3)]
    duplicate_text, near_duplicate_text, short_excerpt_text = (
        embed_in_random_text(" ".join(text.split()[5 : 5 + n_words]), n)
        for (n, text), n_words in zip(items, [20, 13, 12])
    )
    texts = [duplicate_text] * n_copies + [
        f"{near_duplicate_text} page {n}" for n in range(n_copies)
    ]
    documents = make_documents_df(
        spark, dict(enumerate(texts + [short_excerpt_text] * n_copies))
    )
    matches = find_benchmark_matches(documents, make_benchmark_df(spark, items)).select(
        "doc_id", "item_id"
    )
    assert sorted(matches.collect()) == [
        (doc_id, doc_id // n_copies) for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("n_items", [17, 300])
def test_shared_passage_matches_each_item_with_its_own_score(spark, n_items):
    passage = make_random_text(1, 50)
    items = [(n, f"{passage} {make_random_text(10 + n, 10)}") for n in range(n_items)]
    documents = make_documents_df(
        spark,
        {0: embed_in_random_text(passage, 0), 1: embed_in_random_text(items[3][1], 1)},
    )
    matches = find_benchmark_matches(documents, make_benchmark_df(spark, items))
    assert sorted(matches.select("doc_id", "item_id", "score").collect()) == [
        (doc_id, n, 1 if (doc_id, n) == (1, 3) else 50 / 60)
        for doc_id in (0, 1)
        for n in range(n_items)
    ]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    item = make_random_text(6, 20)
    rows = [
        {"doc_id": 1, "text": item},
        {"doc_id": 2, "text": make_random_text(7, 20)},
    ] * 2
    documents = with_conflicting_columns(
        make_documents_df(spark, [*rows, {"doc_id": 3}, {"text": item}])
    )
    decontaminated = drop_contaminated(documents, make_benchmark_df(spark, [(1, item)]))
    assert decontaminated.columns == documents.columns
    assert sorted(row.doc_id for row in decontaminated.collect()) == [2, 2, 3]


def test_handles_empty_benchmark_or_documents(spark):
    text = make_random_text(8, 20)
    assert (
        drop_contaminated(
            make_documents_df(spark, {1: text}), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert flag_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, text)])
    ).isEmpty()
