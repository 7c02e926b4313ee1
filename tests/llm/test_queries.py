"""Integration tests for the corpus queries and pipeline on full tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedloom.llm import queries, queries_sql
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    rows_of,
    run_duckdb_query,
    read_table_rows,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)

REFERENCE_SQL = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_word_removal: queries_sql.REPEATED_WORD_REMOVAL,
    queries.boilerplate_removal: queries_sql.BOILERPLATE_REMOVAL,
}

BENCHMARK_ITEM = make_random_text(99, 30)


@pytest.fixture(scope="module")
def documents(tables) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table_rows(tables, "documents")}


@pytest.fixture
def made_up_tables(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(
        query(spark, tables), run_duckdb_query(tables, REFERENCE_SQL[query])
    )


def test_repeated_bytes_match_brute_force(spark, tables, documents):
    expected = brute_force.find_repeated_bytes(
        {doc_id: row["text"] for doc_id, row in documents.items()}, 50
    )
    for row in expected.values():
        row["n_spans"] = len(row.pop("spans"))
        row["kept_sha256"] = hashlib.sha256(row.pop("kept")).hexdigest()
    assert_same_rows(queries.repeated_byte_removal(spark, tables), expected.values())


def test_language_detection_accuracy_on_held_out_documents(spark, tables, documents):
    predictions = collect_by_key(queries.document_languages(spark, tables), "doc_id")
    held_out_ids = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_ids
    correct_ids = [
        doc_id
        for doc_id in held_out_ids
        if predictions[doc_id]["lang_pred"] == documents[doc_id]["lang"]
    ]
    assert len(correct_ids) >= 0.98 * len(held_out_ids)


def test_quality_filter_agrees_with_labels(spark, tables):
    results = collect_by_key(queries.document_quality(spark, tables), "doc_id")
    labels = [
        r
        for r in read_table_rows(tables, "labels")
        if not results[r["doc_id"]]["base_failed"]
    ]
    match_counts = Counter(
        results[row["doc_id"]]["kept"] == bool(row["quality"]) for row in labels
    )
    assert match_counts[True] >= 0.9 * len(labels)


def test_license_detection_reports_exactly_the_documents_with_license_lines(
    spark, tables, documents
):
    reported_ids = {
        row["doc_id"]
        for row in rows_of(queries.document_licenses(spark, tables).dropna())
    }
    pattern = re.compile("(?i)license|rights reserved")
    assert reported_ids == {
        doc_id for doc_id, row in documents.items() if pattern.search(row["text"])
    }


def test_contamination_flags_match_benchmark_substring_search(spark, tables, documents):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(row["text"]) for row in read_table_rows(tables, "benchmark")
    ]
    texts = {doc_id: normalize_text(row["text"]) for doc_id, row in documents.items()}
    flags_df = queries.benchmark_contamination(spark, tables).select(
        "doc_id", "contaminated"
    )
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert dict(flags_df.collect()) == expected


def test_extracts_article_text_from_each_page(spark, tables):
    results = collect_by_key(queries.page_texts(spark, tables), "page_id")
    for page in read_table_rows(tables, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert list(results[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]


def test_source_mix_upsamples_to_target_word_counts(spark, tables):
    totals_df = (
        queries.source_mix(spark, tables)
        .groupBy("source", "target")
        .sum("size", "taken")
    )
    _, targets, source_sizes, sampled_sizes = zip(*totals_df.collect())
    assert sum(targets) == pytest.approx(1.5 * sum(source_sizes))
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_pipeline_applies_every_stage(spark, made_up_tables):
    texts = [f"{make_random_text(seed, 200)}\nThe same footer" for seed in range(5)]
    texts += [
        "too short",
        replace_random_words(make_random_text(1, 200), 1, 2),
        f"{make_random_text(7, 100)} {BENCHMARK_ITEM}",
    ]
    columns = {
        "doc_id": range(8),
        "text": texts,
        "source": list("abcdefgh"),
        "n_chars": [0] * 8,
    }
    pq.write_table(pa.table(columns), f"{made_up_tables}/documents.parquet")
    results = rows_of(corpus_pipeline.run(spark, made_up_tables))
    assert {row["doc_id"] for row in results} == {0, 1, 2, 3, 4}
    assert {row["doc_id"] for row in results if "footer" in row["text"]} == {0}
    assert sum(len(row["text"].split()) for row in results) == pytest.approx(
        1.5 * 1003, abs=1
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.quality_rules, {3, 4}),
        (corpus_pipeline.line_dedup, {None, 1, 2, 3, 4}),
        (corpus_pipeline.near_duplicates, {None, 1, 2, 3, 4}),
        (corpus_pipeline.decontamination, {1, 2, 3, 4}),
        (corpus_pipeline.source_mixing, {3, 4}),
    ],
)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, made_up_tables, stage, kept
):
    texts = [
        (None, make_random_text(0, 50)),
        (1, None),
        (2, ""),
        (3, make_random_text(3, 60_000)),
        (4, make_random_text(4, 50)),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts + texts[-1:]]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = stage(spark, documents_df, made_up_tables)
    assert result_df.columns[: len(documents_df.columns)] == documents_df.columns
    assert {row.doc_id for row in result_df.select("doc_id").collect()} == kept
    assert stage(spark, documents_df.limit(0), made_up_tables).isEmpty()
