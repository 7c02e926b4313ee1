"""Tests for language identification using synthetic languages."""

import random

import numpy as np
import pytest

from feedloom.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.compare import collect_by_key, rows_of
from tests.llm.corpora import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

# Enough languages to need a multi-byte bitmask. All but the last share the same alphabet.
ALPHABETS = {f"latin{i}": "abcdefghijklmnop" for i in range(9)} | {"greek": "αβγδεζηθ"}


def make_language_sample(lang: str, seed: int, n_words: int) -> str:
    vocabulary = make_random_text(
        list(ALPHABETS).index(lang), 150, ALPHABETS[lang]
    ).split()
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"lang": lang, "text": make_language_sample(lang, n, 100)}
        for lang in ALPHABETS
        for n in range(10)
    ]
    rows += [
        {"lang": None, "text": "unlabelled"},
        {"lang": "silent", "text": None},
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(make_documents_df(spark, rows))
    )


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, model):
    expected = dict(enumerate(list(ALPHABETS) * 5))
    rows = [
        {
            "doc_id": doc_id,
            "lang": "latin0",
            "text": make_language_sample(lang, 100 + doc_id, 6).upper() + "?!",
        }
        for doc_id, lang in expected.items()
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    predictions = collect_by_key(identify_languages(documents, model), "doc_id")
    assert sorted(model.languages) == sorted(ALPHABETS)
    assert {doc_id: row["lang_pred"] for doc_id, row in predictions.items()} == expected
    assert all(0 < row["margin"] <= row["score"] <= 1 for row in predictions.values())


def test_handles_edge_case_texts(spark, model):
    mostly_latin2 = f"{make_language_sample('latin1', 1, 20_000)} {make_language_sample('latin2', 1, 80_000)}"
    texts = [None, "", " \n", "12 + 3 🙂 ́", "漢字", mostly_latin2]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    predictions = identify_languages(
        make_documents_df(spark, [{}, rows[0], *rows]), model
    ).orderBy("doc_id")
    predictions = [(row["lang_pred"], row["score"] > 0) for row in rows_of(predictions)]
    assert predictions == [
        *[("und", False)] * 6,
        (model.languages[0], False),
        ("latin2", True),
    ]


def test_corrects_for_false_positives_of_saturated_bloom_filter(spark, model):
    language_bits = (model.masks[0] & 1) << 1
    noise_bits = (np.random.default_rng(1).random(len(language_bits)) < 0.95).astype(
        np.uint8
    )
    saturated_model = LanguageModel(
        ["noise", "own"], (language_bits | noise_bits)[None], np.array([0.95**2, 0])
    )
    text = f"{make_language_sample(model.languages[0], 1, 300)} {make_random_text(50, 300, 'qrstuvwxyz' * 2 + 'äöüàèìòù')}"
    assert (
        identify_languages(make_documents_df(spark, {1: text}), saturated_model)
        .first()
        .lang_pred
        == "own"
    )


def test_training_covers_every_language_with_minimal_sample(spark):
    rows = [
        {"lang": lang, "text": make_language_sample(lang, n, 100)}
        for lang in ALPHABETS
        for n in range(3)
    ]
    trained_model = train_language_model(make_documents_df(spark, rows), sample_bytes=1)
    assert trained_model.false_positive_rates.all()


def test_handles_empty_training_or_input_data(spark, model):
    empty_model = train_language_model(make_documents_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, {1: "a"}), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_distinguishes_languages_that_differ_only_in_word_frequencies(spark):
    rng = np.random.default_rng(1)
    vocabulary = make_random_text(1, 2000, "abcdefgh").split()
    word_weights = np.exp(rng.normal(0, 0.7, (3, 2000))) / np.arange(1, 2001)

    def sample_documents(language_ids: list[int]):
        texts = (
            rng.choice(vocabulary, 200, p=word_weights[n] / word_weights[n].sum())
            for n in language_ids
        )
        label_rows = [{"doc_id": n, "lang": str(n)} for n in language_ids]
        return make_documents_df(
            spark,
            [
                row | {"text": " ".join(tokens)}
                for row, tokens in zip(label_rows, texts)
            ],
        )

    trained_model = train_language_model(
        sample_documents([0] * 300 + [1] * 80 + [2] * 40)
    )
    predictions = identify_languages(sample_documents([0, 1, 2] * 20), trained_model)
    assert predictions.where("lang_pred = string(doc_id)").count() >= 57
