"""Persist fitted linear models as human-readable tables of named weights."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedloom.session import collect_settings, create_local_dataframe
from feedloom.sinks.tables import VersionedTable

# Maps prediction target -> feature -> weight.
Weights = Mapping[str, Mapping[str, float]]


def weights_to_dataframe(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert weights to a DataFrame with one row per target and feature."""
    rows = (
        {"target": target, "feature": feature, "weight": weight}
        for target, feature_weights in weights.items()
        for feature, weight in feature_weights.items()
    )
    return create_local_dataframe(
        spark, rows, "target string, feature string, weight double"
    )


def save_weights(spark: SparkSession, root: str, weights: Weights) -> None:
    """Save the weights as the current model version under ``root``."""
    VersionedTable(spark, root).replace(
        weights_to_dataframe(spark, weights).coalesce(1)
    )


def load_weights(spark: SparkSession, root: str) -> Weights:
    """Load the weights of the current model version under ``root``."""
    weights: dict[str, dict[str, float]] = {}
    for row in collect_settings(VersionedTable(spark, root).read(), "The model"):
        weights.setdefault(row.target, {})[row.feature] = row.weight
    return weights
