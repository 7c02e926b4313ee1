"""Tests for boilerplate line removal based on the number of distinct sites per line."""

import pytest

from feedloom.llm.line_dedup import remove_boilerplate_lines
from tests.compare import collect_by_key, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("min_sites", "sketch_bits"), [(5, 10), (100, 7)])
def test_site_threshold_is_exact_despite_approximate_sketches(
    spark, min_sites, sketch_bits
):
    """Line ``n`` appears on exactly ``n`` sites."""
    texts = ["\n".join(f"line {n}" for n in range(site, 201)) for site in range(1, 201)]
    rows = [
        {"doc_id": doc_id, "text": text, "source": f"site{doc_id}"}
        for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS * 5)
    ]
    documents = make_documents_df(spark, rows)
    cleaned = remove_boilerplate_lines(documents, min_sites, sketch_bits=sketch_bits)
    actual = {
        doc_id: row["text"] for doc_id, row in collect_by_key(cleaned, "doc_id").items()
    }
    assert actual == brute_force.remove_boilerplate(rows, min_sites)


def test_counts_distinct_sites_not_documents(spark):
    rows = [
        (1, "a", "notice\nours\n\nnotice"),
        (2, "a", "ours\nunhosted"),
        (3, "b", " notice\r\n\nown"),
        (3, "b", " notice\r\n\nown"),
        (3, "b", "other\nnotice"),
        (4, None, "unhosted\nnotice"),
        (5, "b", None),
        (None, "b", "notice"),
    ]
    documents = make_documents_df(
        spark, [dict(zip(("doc_id", "source", "text"), row)) for row in rows]
    )
    documents = with_conflicting_columns(documents)
    cleaned = remove_boilerplate_lines(documents, min_sites=2).orderBy("doc_id", "text")
    assert cleaned.columns == documents.columns
    assert [(row["text"], row["removed_lines"]) for row in rows_of(cleaned)] == [
        ("", [0]),
        ("ours\n", [0, 3]),
        ("ours\nunhosted", []),
        ("\nown", [0]),
        ("\nown", [0]),
        ("other", [1]),
        ("unhosted", [1]),
        (None, []),
    ]


def test_spare_first_preserves_long_duplicated_text_in_first_document(spark):
    text = "\n".join(f"line {line_no}" for line_no in range(50_000))
    rows = [
        {"doc_id": doc_id, "source": str(doc_id), "text": f"{text}\nown {doc_id}"}
        for doc_id in (7, 3)
    ]
    cleaned = remove_boilerplate_lines(
        make_documents_df(spark, rows), min_sites=2, spare_first=True
    )
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        3: f"{text}\nown 3",
        7: "own 7",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(make_documents_df(spark, [])).isEmpty()
