"""Tests for the reconciliation business rules, using small hand-calculated examples."""

import pytest
from pyspark.sql.functions import explode, lit

from feedloom.operators.inventory import quality, reports
from feedloom.operators.inventory.quarantine import (
    filter_accepted_rows,
    with_quarantine_reasons,
)
from feedloom.operators.inventory.reconcile import (
    integrate_inventory,
    reconcile_catalog,
    reconcile_suppliers,
)
from feedloom.operators.inventory.triage import TriageRules
from feedloom.operators.inventory.validation import ValidationError, validate_inputs
from feedloom.session import materialize
from feedloom.sources.layouts import SOURCES
from tests.builders import make_catalog_record, make_feed_row, standard
from tests.compare import rows_of

A, B = "Source A", "Source B"
SOURCE_LABEL_COLUMNS = "selected_price_source", "stock_constraint_source"


def make_source_dfs(spark, *rows_per_source):
    return [
        standard(spark, source, rows) for source, rows in zip(SOURCES, rows_per_source)
    ]


def columns(inventory_df, *column_names):
    sorted_rows = sorted(rows_of(inventory_df), key=lambda row: row["product_id"])
    return [tuple(row[name] for name in column_names) for row in sorted_rows]


@pytest.fixture(scope="module")
def shop(spark):
    """Build an inventory from seven products that exercise each source coverage case."""
    feed_a = [
        make_feed_row(12345678, "9,10", 24),
        make_feed_row(23456789, "13,75", 8),
        make_feed_row(34567890, "16,40", 0),
        make_feed_row(45678901, "10,20", 13),
        make_feed_row(56789012, "19,10", 5),
    ]
    feed_b = [
        make_feed_row("012345678", "9.40", 19, ean=11, sku="b1"),
        make_feed_row("023456789", "13.10", 10, ean=22, sku="b2"),
        make_feed_row("034567890", "16.90", 4, ean="   ", sku="b3"),
        make_feed_row("045678901", "10.10", 16, ean=44),
        make_feed_row("067890123", "7.25", 11, ean=66, sku="b6"),
    ]
    catalog = [
        make_catalog_record("012345678", 9.25, 21, ean=10),
        make_catalog_record("023456789", 13.55, 7, ean=20),
        make_catalog_record("034567890", 17.20, 2, ean=30),
        make_catalog_record("056789012", 19.00, 5, ean=50),
        make_catalog_record("099999999", 8.90, 3),
    ]
    return materialize(
        integrate_inventory(*make_source_dfs(spark, feed_a, feed_b, catalog))
    )


def test_selects_higher_price_and_lower_stock(shop):
    selection_columns = "selected_unit_price", "sellable_qty", *SOURCE_LABEL_COLUMNS
    assert columns(
        shop,
        "product_id",
        *selection_columns,
        "price_gap",
        "price_gap_pct",
        "stock_gap"
    ) == [
        ("012345678", 9.40, 19, B, B, 0.30, 0.0330, -5),
        ("023456789", 13.75, 8, A, A, -0.65, 0.0496, 2),
        ("034567890", 16.90, 0, B, A, 0.50, 0.0305, 4),
        ("045678901", 10.20, 13, A, A, -0.10, 0.0099, 3),
        ("056789012", 19.00, 5, None, None, None, None, None),
        ("099999999", 8.90, 3, None, None, None, None, None),
    ]


def test_products_are_classified(shop):
    classification_columns = "source_coverage", "availability_status", "review_priority"
    assert columns(shop, "sellable_inventory_value", *classification_columns) == [
        (178.60, "supplier_and_catalog", "in_stock", "no_action"),
        (110.00, "supplier_and_catalog", "in_stock", "no_action"),
        (0.00, "supplier_and_catalog", "out_of_stock", "stock_replenishment"),
        (132.60, "supplier_only", "in_stock", "catalog_mapping"),
        (95.00, "catalog_only", "low_stock", "catalog_mapping"),
        (26.70, "catalog_only", "low_stock", "catalog_mapping"),
    ]


def test_supplier_placeholders_take_precedence_over_catalog_values(shop):
    assert columns(shop, "ean", "sku") == [
        ("11", "b1"),
        ("22", "b2"),
        ("UNKNOWN", "b3"),
        ("44", "CATALOG_ONLY"),
        ("50", "CATALOG_ONLY"),
        (None, "CATALOG_ONLY"),
    ]


def test_summaries_are_in_report_order(shop):
    expected_coverage = [
        ("supplier_and_catalog", "matched", 3, 27, 288.60, 1),
        ("catalog_only", "missing_from_supplier_feeds", 2, 8, 121.70, 2),
        ("supplier_only", "missing_from_catalog", 1, 13, 132.60, 3),
    ]
    assert reports.coverage_summary(shop).collect() == expected_coverage
    dense_rows = reports.coverage_summary(shop, dense=True).collect()
    assert dense_rows[:3] == expected_coverage
    assert [row[2:5] for row in dense_rows[3:]] == [(0, 0, 0.0)] * 6
    assert reports.availability_summary(shop).collect() == [
        ("low_stock", "catalog_mapping", 2, 121.70, 1),
        ("in_stock", "catalog_mapping", 1, 132.60, 2),
        ("in_stock", "no_action", 2, 288.60, 3),
        ("out_of_stock", "stock_replenishment", 1, 0.0, 4),
    ]


def test_ties_thresholds_and_missing_prices(spark):
    cases = {
        ((10, 6), (10, 6)): (10.0, B, B, 0.0, "in_stock", "no_action"),
        ((100, 10), (105, 15)): (105.0, B, A, 0.05, "in_stock", "no_action"),
        ((100, 10), (105.01, 10)): (
            105.01,
            B,
            B,
            0.0501,
            "in_stock",
            "commercial_review",
        ),
        ((10, 11), (10, 5)): (10.0, B, B, 0.0, "low_stock", "commercial_review"),
        ((10, 0), (20, 9)): (20.0, B, A, 1.0, "out_of_stock", "stock_replenishment"),
        ((0, 9), (5, 9)): (5.0, B, B, None, "in_stock", "no_action"),
        ((None, 9), (5, 9)): (5.0, A, B, None, "in_stock", "no_action"),
        ((5, 9), (None, 9)): (5.0, A, B, None, "in_stock", "no_action"),
        ((None, 9), (None, 9)): (7.0, A, B, None, "in_stock", "no_action"),
        ((10, -1), (10, 2)): (10.0, B, A, 0.0, "unknown", "no_action"),
    }
    feeds = (
        [make_feed_row(n, *case[side]) for n, case in enumerate(cases)]
        for side in (0, 1)
    )
    inventory_df = integrate_inventory(
        *make_source_dfs(
            spark, *feeds, [make_catalog_record(n) for n in range(len(cases))]
        )
    )
    price_columns = "selected_unit_price", *SOURCE_LABEL_COLUMNS, "price_gap_pct"
    actual = columns(
        inventory_df, *price_columns, "availability_status", "review_priority"
    )
    assert actual == list(cases.values())


def test_thresholds_are_configurable_and_missing_ids_never_match(spark):
    feed_a = [make_feed_row(1, 100, 8), make_feed_row(None), make_feed_row(" ")]
    feed_b = [make_feed_row(1, 102, 10), make_feed_row(None)]
    rules = TriageRules(low_stock_max=8, price_tolerance=0.01, stock_tolerance=1)
    inventory_df = integrate_inventory(
        *make_source_dfs(spark, feed_a, feed_b, [make_catalog_record(None)]), rules
    )
    flags = columns(
        inventory_df, "availability_status", "price_gap_flag", "stock_gap_flag"
    )
    assert flags == [("low_stock", True, True)]


def test_duplicate_join_key_error_identifies_source(spark):
    unique_df, duplicated_df, catalog_df = make_source_dfs(
        spark,
        [make_feed_row(1)],
        [make_feed_row(2), make_feed_row("2.0")],
        [make_catalog_record(3)] * 3,
    )
    with pytest.raises(ValidationError, match="Source B .* 1 violation"):
        reconcile_suppliers(unique_df, duplicated_df)
    with pytest.raises(ValidationError, match="Catalog .* 2 violation"):
        reconcile_catalog(
            reconcile_suppliers(unique_df, duplicated_df, validate=False), catalog_df
        )


def test_validation_counts_all_violations_and_raises_on_first_failure(spark):
    feed_a = [
        make_feed_row(1, qty=-2),
        make_feed_row(2, qty=-0.5, list_price=-1),
        make_feed_row(None),
    ]
    source_dfs = make_source_dfs(
        spark,
        feed_a,
        [],
        [make_catalog_record(1, -1), make_catalog_record(1), make_catalog_record(1)],
    )
    checks_df = validate_inputs(*source_dfs, strict=False).orderBy("check_no")
    assert [row.violations for row in checks_df.collect()] == [
        0,
        0,
        2,
        1,
        0,
        0,
        0,
        0,
        1,
    ]
    with pytest.raises(
        ValidationError, match="Catalog failed check duplicates_catalog"
    ):
        validate_inputs(*source_dfs)
    assert quality.quality_report(source_dfs[0]).first().asDict() == {
        "rows": 3,
        "negative_qty": 1,
        "negative_unit_price": 0,
        "negative_list_price": 1,
        "duplicate_product_ids": 0,
        "missing_product_ids": 1,
    }


def test_joins_are_scoped_by_run_id_and_null_run_ids_never_match(spark):
    def with_run_ids(df, *run_ids):
        return df.withColumn("run_id", explode(lit(list(run_ids))))

    feed_rows = [make_feed_row(1), make_feed_row(None)]
    feed_a_df, feed_b_df, catalog_df = make_source_dfs(
        spark, feed_rows, feed_rows, [make_catalog_record(1), make_catalog_record(None)]
    )
    inventory_df = integrate_inventory(
        with_run_ids(feed_a_df, 1, 2, 2, 3, None),
        with_run_ids(feed_b_df, 1, 2, 4, None),
        with_run_ids(catalog_df, 1, 3, None),
        by=["run_id"],
        validate=False,
    )
    assert inventory_df.orderBy("run_id").select(
        "run_id", "source_coverage"
    ).collect() == [
        (None, "catalog_only"),
        (1, "supplier_and_catalog"),
        (2, "supplier_only"),
        (2, "supplier_only"),
        (3, "catalog_only"),
    ]
