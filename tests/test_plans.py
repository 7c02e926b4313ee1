"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from feedloom.queries import feedback, feeds, files, inventory


@pytest.fixture
def plan_of(spark, small_tables, with_settings, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9000",
        }
    )

    def explain(query) -> str:
        query(spark, small_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (feeds.standardize_feed_a, 0),
        (feeds.read_json_catalog, 1),
        (files.detect_feed_encodings, 0),
        (files.read_semicolon_feed, 1),
        (inventory.supplier_reconciliation, 2),
        (inventory.integrate_inventory, 4),
        (inventory.identity_conflicts, 2),
        (feedback.render_prompts, 1),
        (feedback.render_emails, 2),
        (feedback.check_reflections, 0),
        (feedback.extract_survey_fields, 0),
        (feedback.missed_feedback_audit, 1),
    ],
)
def test_plan_is_jvm_only_with_expected_shuffle_count(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)


def test_answers_are_not_broadcast_even_below_threshold(plan_of, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    plan = plan_of(feedback.reflection_tone_review)
    assert re.findall(r"\w+Join", plan) == ["SortMergeJoin"]


def test_row_change_detection_uses_one_shuffle_and_one_sort(plan_of):
    plan = plan_of(feeds.feed_row_changes)
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1


def test_inventory_scan_pushes_down_delivery_filters_and_prunes_columns(plan_of):
    plan = plan_of(inventory.integrate_inventory)
    assert (
        len(re.findall(r"PushedFilters: \[[^\]]*EqualTo\(delivery_id,\d+\)", plan)) == 3
    )
    assert (
        "struct<delivery_id:bigint,product_id:string,unit_price:string,qty:string>"
        in plan
    )


def test_scoring_prunes_free_text_columns(plan_of):
    [read_schema] = re.findall(
        "ReadSchema: .*", plan_of(feedback.score_epistemic_maturity)
    )
    assert not re.search("notes|criticality|blockers", read_schema)


def test_json_is_parsed_once(plan_of):
    """Only malformed response bodies are parsed a second time, using a string schema."""
    plan = plan_of(inventory.integrate_inventory)
    assert re.findall(r"from_json\(.*?products,(\w+)", plan) == [
        "StringType",
        "ArrayType",
    ]


def test_review_queue_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of(inventory.review_queue))
