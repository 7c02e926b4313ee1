"""Tests that a relayed shuffle delivers the same records as a direct one, in far fewer rows."""

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import parcels
from feedloom.llm.jaccard_join import cluster_near_duplicates
from feedloom.llm.substring_dedup import remove_repeated_words
from feedloom.llm.suffix_dedup import remove_repeated_bytes
from feedloom.llm.texts import Texts
from tests.compare import collect_by_key
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_overlapping_texts,
    make_random_text,
)

N_GROUPS = 50
MESSAGE_PARCELS = parcels.Parcels(number=np.int32, text=Texts)


@pytest.fixture
def relayed(monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 1)


@pytest.fixture(scope="module")
def texts():
    """Build edge-case and overlapping texts, plus a cluster repeating one passage in every block."""
    return make_overlapping_texts(5, 60) | {
        2000 + n: replace_random_words(make_random_text(9, 60), n, n % 2)
        for n in range(40)
    }


def exchange_random_messages(spark, layout) -> dict:
    """Send 200 messages from each origin to random targets and return what each target receives."""

    def pack_messages(origin: int) -> pa.Table:
        targets = np.random.default_rng(origin).integers(N_GROUPS, size=200)
        messages = Texts.of(pa.array([f"{origin}:{n};" * (n % 3) for n in range(200)]))
        return layout.pack(origin, targets, number=np.arange(200), text=messages)

    def summarize_group(group: pa.Table) -> pa.Table:
        records = str([column.tolist() for column in layout.unpack(group).values()])
        return pa.table(
            {"target": group["target"][:1], "rows": [len(group)], "records": [records]}
        )

    packed = spark.createDataFrame(
        pa.concat_tables(map(pack_messages, range(N_GROUPS)))
    )
    schema = "target int, rows long, records string"
    return collect_by_key(
        layout.deliver(packed).applyInArrow(summarize_group, schema), "target"
    )


def test_relayed_shuffle_preserves_records_and_order(spark, relayed):
    direct_results = exchange_random_messages(spark, MESSAGE_PARCELS)
    relayed_results = exchange_random_messages(spark, MESSAGE_PARCELS.among(N_GROUPS))
    assert direct_results.keys() == relayed_results.keys() == set(range(N_GROUPS))
    for target, received in relayed_results.items():
        assert received["records"] == direct_results[target]["records"]
        assert received["rows"] <= 8 < 40 < direct_results[target]["rows"]


def test_relayed_byte_dedup_matches_brute_force(spark, texts, relayed):
    deduplicated = remove_repeated_bytes(
        make_documents_df(spark, texts), block_bytes=4000, hot_pieces=16
    )
    assert collect_by_key(deduplicated, "doc_id") == brute_force.find_repeated_bytes(
        texts, 50
    )


def test_relayed_word_dedup_matches_brute_force(spark, texts, relayed):
    deduplicated = collect_by_key(
        remove_repeated_words(make_documents_df(spark, texts), block_bytes=4000),
        "doc_id",
    )
    actual = {
        doc_id: {**row, "text": brute_force.words(row["text"])}
        for doc_id, row in deduplicated.items()
    }
    assert actual == brute_force.repeated_words(texts, 20)


def test_relayed_shuffle_preserves_near_duplicate_components(spark, texts, request):
    documents = make_documents_df(spark, texts)
    expected = collect_by_key(cluster_near_duplicates(documents), "doc_id")
    request.getfixturevalue("relayed")
    assert (
        collect_by_key(cluster_near_duplicates(documents, block_bytes=4000), "doc_id")
        == expected
    )
