"""Predict which in-stock products will be out of stock in a supplier's next delivery."""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    greatest,
    lag,
    lead,
    lit,
    sqrt,
    try_divide,
    when,
)

INTERCEPT = "intercept"
FEATURES = ("scarcity", "last_units", "out_of_stock_share", "sales_pressure")


def build_stock_features(stock_history: DataFrame) -> DataFrame:
    """Build current and historical features and the ``went_out`` label for each in-stock row.

    ``stock_history`` holds the accepted ``qty`` per ``product_id`` and delivery number (``step``).
    ``went_out`` is the only column that uses future data, and is null if the product is missing
    from the next delivery.
    """
    product_window = Window.partitionBy("product_id").orderBy("step")
    qty = col("qty")
    in_next_delivery = lead("step").over(product_window) == col("step") + 1
    # A drop to zero is censored: it does not show how much more would have sold.
    units_sold = when(
        qty > 0, greatest(lag(qty).over(product_window) - qty, lit(0))
    ).otherwise(0)
    sales_rate = avg("sold").over(product_window)
    return (
        stock_history.withColumn("sold", units_sold)
        .select(
            "product_id",
            "step",
            "qty",
            when(in_next_delivery, lead(qty).over(product_window) == 0).alias(
                "went_out"
            ),
            try_divide(lit(1.0), sqrt(qty)).alias("scarcity"),
            try_divide(lit(1.0), qty).alias("last_units"),
            avg((qty == 0).cast("int"))
            .over(product_window)
            .alias("out_of_stock_share"),
            try_divide(sales_rate, sales_rate + qty).alias("sales_pressure"),
        )
        .where(qty > 0)
    )


def fit_stockout_model(examples: DataFrame) -> dict[str, float]:
    """Fit a logistic regression on labeled ``build_stock_features`` rows and return its weights.

    If either class has no examples, return only an intercept based on the smoothed stockout rate.
    """
    labeled_df = examples.where(col("went_out").isNotNull())
    n_positive, n_negative = labeled_df.agg(
        count_if("went_out"), count_if(~col("went_out"))
    ).first()
    if not n_positive or not n_negative:
        return {INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))}
    training_df = labeled_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("went_out").cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=1 / (n_positive + n_negative), maxIter=20, tol=1e-4
    ).fit(training_df)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }


def with_stockout_risk(features: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add ``risk``, the probability that the product is out of stock in the next delivery."""
    terms = (col(name) * weights.get(name, 0.0) for name in FEATURES)
    log_odds = sum(terms, lit(weights[INTERCEPT]))
    return features.withColumn("risk", 1 / (1 + exp(-log_odds)))
