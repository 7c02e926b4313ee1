"""Inventory queries and reports built from the accepted rows of each source's current delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.operators.inventory import (
    identity,
    reconcile,
    reports,
    stockout_model,
    suppliers,
)
from feedloom.operators.inventory.deliveries import Deliveries, number_deliveries
from feedloom.operators.inventory.quarantine import filter_accepted_rows
from feedloom.operators.inventory.triage import DEFAULT_RULES, TriageRules
from feedloom.session import materialize, new_work_path
from feedloom.sinks import inventory_csv
from feedloom.sinks.weights import save_weights
from feedloom.sources.layouts import FEEDS, SOURCE_A, SOURCES


def supplier_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile products present in both feeds, taking the higher price and the lower stock."""
    return reconcile.reconcile_suppliers(
        *_load_accepted_rows(spark, tables_dir, FEEDS), validate=False
    )


def catalog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer join the supplier view to the catalog and label each product's source coverage."""
    feed_a, feed_b, catalog = _load_accepted_rows(spark, tables_dir, SOURCES)
    supplier_view = reconcile.reconcile_suppliers(feed_a, feed_b, validate=False)
    return reconcile.reconcile_catalog(supplier_view, catalog, validate=False)


def integrate_inventory(
    spark: SparkSession, tables_dir: str, rules: TriageRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per product with price, sellable stock, value, availability and priority."""
    source_dfs = _load_accepted_rows(spark, tables_dir, SOURCES)
    return reconcile.integrate_inventory(*source_dfs, rules, validate=False)


def export_inventory(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Write the business CSV sorted by product and read it back with row numbers."""
    export_path = home or new_work_path(spark, "export")
    inventory_csv.export_inventory(integrate_inventory(spark, tables_dir), export_path)
    return inventory_csv.with_row_numbers(inventory_csv.read_export(spark, export_path))


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate product count, stock and value by source coverage and catalog alignment."""
    return reports.coverage_summary(integrate_inventory(spark, tables_dir))


def availability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the review workload and its stock value by availability and priority."""
    return reports.availability_summary(integrate_inventory(spark, tables_dir))


def single_supplier_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the stock dropped by reconciliation because it appears in only one feed."""
    return reports.single_supplier_products(
        _load_current_deliveries(spark, tables_dir).stacked()
    )


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 highest-value products that need action, per supplier and priority."""
    return reports.build_review_queue(integrate_inventory(spark, tables_dir))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare suppliers on availability, feed discrepancies, catalog gaps and stock value."""
    return suppliers.supplier_scorecard(integrate_inventory(spark, tables_dir))


def catalog_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the stock and price updates the catalog needs and flag where it oversells."""
    return reports.catalog_corrections(catalog_reconciliation(spark, tables_dir))


def gap_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the commercial review workload under alternative gap thresholds."""
    return reports.sweep_gap_thresholds(integrate_inventory(spark, tables_dir))


def inventory_value_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all products by sellable value and assign ABC classes."""
    return reports.assign_abc_classes(integrate_inventory(spark, tables_dir))


def approx_price_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate price gap quantiles per supplier to help set gap thresholds."""
    return suppliers.price_gap_quantiles(supplier_reconciliation(spark, tables_dir))


def identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products whose barcode, registry code or VAT rate differs between sources."""
    return identity.find_identity_conflicts(
        _load_current_deliveries(spark, tables_dir).stacked()
    )


def product_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster ids that refer to the same product, based on shared barcodes and registry codes."""
    return identity.cluster_product_ids(
        _load_current_deliveries(spark, tables_dir).stacked()
    )


def catalog_mapping_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-match products missing from the catalog to unmatched catalog rows by description."""
    return identity.find_mapping_candidates(catalog_reconciliation(spark, tables_dir))


def stockout_risk(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Return each in-stock product's predicted stockout risk and the observed outcome.

    Source A's latest delivery is held out and provides the outcome. The model is trained on
    changes between earlier deliveries, saved, and used to score the second-to-last delivery.
    """
    deliveries = Deliveries.from_tables(spark, tables_dir)
    delivery_steps = number_deliveries(deliveries.log).where(
        col("source_name") == SOURCE_A
    )
    accepted_rows = filter_accepted_rows(deliveries.standard(SOURCE_A), ["delivery_id"])
    features = materialize(
        stockout_model.build_stock_features(
            accepted_rows.join(delivery_steps, "delivery_id")
        )
    )

    step = col("step")
    scoring_step = delivery_steps.count() - 1
    weights = stockout_model.fit_stockout_model(features.where(step < scoring_step))
    save_weights(
        spark, home or new_work_path(spark, "stockout-model"), {"went_out": weights}
    )
    scoring_features = features.where((step == scoring_step) & (step > 1))
    predictions = stockout_model.with_stockout_risk(scoring_features, weights)
    return predictions.select("product_id", "qty", "went_out", "risk")


def _load_current_deliveries(spark: SparkSession, tables_dir: str) -> Deliveries:
    return Deliveries.from_tables(spark, tables_dir).current()


def _load_accepted_rows(
    spark: SparkSession, tables_dir: str, sources: tuple[str, ...]
) -> list[DataFrame]:
    current_deliveries = _load_current_deliveries(spark, tables_dir)
    return [
        filter_accepted_rows(current_deliveries.standard(source)) for source in sources
    ]
