"""Tests for license detection using templates embedded in synthetic text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.license_scan import scan_licenses, winnow
from feedloom.llm.license_templates import MIT, UNLICENSE, Template, standard_templates
from tests.compare import collect_by_key, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)


def scan_embedded_passages(spark, passages, **options) -> dict:
    """Embed each passage in random text and map it to its single scan result and span text."""
    passages = list(passages)
    texts = [
        f"Ünï {make_random_text(n, 50)}\n{passage}\n{make_random_text(n, 9)}"
        for n, passage in enumerate(passages)
    ]
    matches = collect_by_key(
        scan_licenses(make_documents_df(spark, dict(enumerate(texts))), **options),
        "doc_id",
    )
    return {
        passages[doc_id]: {
            **match,
            "span": texts[doc_id][match["span_start"] : match["span_end"]],
        }
        for doc_id, match in matches.items()
    }


@settings(max_examples=200)
@given(st.lists(st.integers(0, 9), min_size=1), st.integers(1, 5))
def test_winnowing_selects_a_minimum_from_every_window(hashes, width):
    selected_indices = winnow(np.array(hashes), width)
    for start in range(max(len(hashes) - width + 1, 1)):
        window_fingerprints = [
            hashes[i] for i in selected_indices if start <= i < start + width
        ]
        assert min(window_fingerprints) == min(hashes[start : start + width])


def test_distinguishes_each_template_from_similar_licenses(spark):
    templates = standard_templates()
    matches = scan_embedded_passages(spark, [template.text for template in templates])
    for license_id, kind, text, *_ in templates:
        match = matches[text]
        assert (match["license_id"], match["kind"], match["coverage"]) == (
            license_id,
            kind,
            1,
        )
        assert match["span"] == text.rstrip(".")


def test_notices_match_only_with_required_keywords(spark):
    expected = {
        "Released under the MIT License.": "MIT",
        "Released under the Acme License.": None,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Available under the Apache License 2.0": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "© ALL RIGHTS RESERVED": "All-Rights-Reserved",
        "Some rights reserved.": None,
        MIT[:200]: None,
    }
    assert {
        text: row["license_id"]
        for text, row in scan_embedded_passages(spark, expected).items()
    } == expected


def test_detects_edited_license_in_comment_and_reports_coverage(spark):
    text = replace_random_words(" ".join(MIT.split()), 1, 10).replace(
        " shall ", "\n * must not ever "
    )
    (match,) = scan_embedded_passages(spark, [text]).values()
    assert match["license_id"] == "MIT"
    assert match["coverage"] == pytest.approx(0.92, abs=0.02)


def test_custom_templates_replace_defaults(spark):
    custom_template = Template("House-Terms", "restricted", make_random_text(77, 30))
    matches = scan_embedded_passages(
        spark, [custom_template.text, MIT], templates=[custom_template]
    )
    assert [row["license_id"] for row in matches.values()] == ["House-Terms", None]


def test_handles_edge_cases_and_multiple_notices_in_long_text(spark):
    long_text = f"All rights reserved. All rights reserved. {make_random_text(1, 200_000)} CC BY-SA 3.0"
    rows = [{"doc_id": 1, "text": text} for text in EDGE_CASE_TEXTS] + [
        {"text": long_text}
    ]
    matches = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).orderBy("span_start")
    assert [
        (row["doc_id"], row["license_id"], row["span_end"]) for row in rows_of(matches)
    ] == [
        *[(1, None, None)] * len(EDGE_CASE_TEXTS),
        (None, "All-Rights-Reserved", 19),
        (None, "All-Rights-Reserved", 40),
        (None, "CC-BY-SA-3.0", len(long_text)),
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_coverage_and_span_use_full_text_of_short_licenses(spark):
    endings = {
        "ISC": ("AND FITNESS", "PERFORMANCE OF THIS SOFTWARE"),
        "BSD-2-Clause": ("with the distribution", "POSSIBILITY OF SUCH DAMAGE"),
        "BSD-3-Clause": ("written permission", "POSSIBILITY OF SUCH DAMAGE"),
        "Zlib": ("following restrictions", "from any source distribution"),
        "Unlicense": ("into the public domain", "unlicense.org"),
    }
    templates_by_length = sorted(
        standard_templates(), key=lambda template: len(template.text)
    )
    full_texts = {
        template.license_id: " ".join(template.text.split())
        for template in templates_by_length
    }
    variants = {}
    for license_id, (cutoff_phrase, _) in endings.items():
        head, _, suffix = full_texts[license_id].partition(cutoff_phrase)
        prefix = head + cutoff_phrase
        variants[license_id] = (
            prefix + suffix,
            f"{prefix} {replace_random_words(suffix, 1, 10)}",
            prefix,
        )
    matches = scan_embedded_passages(
        spark, [text for texts in variants.values() for text in texts]
    )
    for license_id, texts in variants.items():
        full, edited, truncated = (matches[text] for text in texts)
        assert {match["license_id"] for match in (full, edited, truncated)} == {
            license_id
        }
        assert full["span"].endswith(endings[license_id][1])
        assert truncated["span"] == texts[-1]
        assert truncated["coverage"] < edited["coverage"] < full["coverage"] == 1


def test_detects_closely_spaced_license_prefixes_separately(spark):
    matches = rows_of(
        scan_licenses(
            make_documents_df(spark, {1: f"{UNLICENSE} {make_random_text(1, 5)} " * 3})
        )
    )
    assert [row["license_id"] for row in matches] == ["Unlicense"] * 3
