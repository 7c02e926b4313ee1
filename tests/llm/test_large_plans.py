"""Tests that execution plans for very large corpora return the same rows as small-corpus plans."""

import pytest

from feedloom.llm.decontamination import flag_contamination
from feedloom.llm.jaccard_join import cluster_near_duplicates
from feedloom.llm.line_dedup import remove_boilerplate_lines
from feedloom.llm.mixing import plan_mix, cyclic_weights
from feedloom.llm.quality_rules import judge_quality
from feedloom.operators import groups
from feedloom.session import create_local_dataframe
from tests.compare import collect_by_key
from tests.llm.corpora import make_documents_df, replace_random_words, make_random_text

PASSAGE = make_random_text(1, 90)


def contamination(documents):
    items = [
        {"item_id": 1, "text": PASSAGE},
        {"item_id": 2, "text": make_random_text(2, 30)},
    ]
    benchmark = create_local_dataframe(
        documents.sparkSession, items, "item_id long, text string"
    )
    return flag_contamination(documents, benchmark)


OPERATORS = {
    "quality rules": judge_quality,
    "line dedup": remove_boilerplate_lines,
    "near duplicates": lambda df: cluster_near_duplicates(
        df, group_members=2, block_bytes=8000
    ),
    "decontamination": contamination,
    "mixing": lambda df: plan_mix(df, cyclic_weights((5, 2, 1))),
}


@pytest.fixture(scope="module")
def crowded(spark):
    """Build a skewed corpus: a third are near duplicates from one source, and all share a footer."""
    rows = []
    for doc_id in range(90):
        text = (
            make_random_text(100 + doc_id, 5 + doc_id)
            if doc_id % 3
            else replace_random_words(PASSAGE, doc_id, 1)
        )
        source = [None, *"abcdefg"][doc_id % 8] if doc_id % 3 else "hot"
        rows.append({"doc_id": doc_id, "source": source, "text": f"{text}\nimprint"})
    return make_documents_df(spark, rows)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_when_lookups_exceed_broadcast_limit(
    crowded, monkeypatch, operator
):
    expected = collect_by_key(operator(crowded), "doc_id")
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "PART_ROWS", 4)
    assert collect_by_key(operator(crowded), "doc_id") == expected
