"""Estimate the form's undisclosed scoring weights from submissions with supplied scores.

Form scores are sums of points, so a linear model with one binary feature per structured answer
fits them well, and its coefficients can be interpreted as those points.
"""

from collections.abc import Mapping

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sha2,
    transform,
    when,
    zeroifnull,
)

from feedloom.functions.constants import typed_literal
from feedloom.operators.survey.answers import answer_items, prefix_codes
from feedloom.operators.survey.scoring import is_in_range
from feedloom.sources.form import MULTI_SELECT, SINGLE_SELECT, SCORE_MAXIMA, Form

INTERCEPT = "intercept"

# L2 regularization strength, as an equivalent number of submissions. It prevents extreme weights
# for rare answers in a small sample, and its effect shrinks as the sample grows.
RIDGE_PENALTY = 1.0


def build_score_examples(submissions: DataFrame, form: Form) -> DataFrame:
    """Return each submission's structured ``answers``, supplied scores and dataset ``split``.

    Submissions with both scores in range are labeled. About 3/16 of them are held out as ``test``,
    chosen deterministically by hashing the submission id.
    """
    links = transform(
        "challenge_links",
        lambda link: prefix_codes(
            concat(lit("blockers_for_"), link.challenge), link.blockers
        ),
    )
    single_select_items = (
        concat(lit(f"{question}:"), form.answered(question).code)
        for question in SINGLE_SELECT
    )
    answers = concat(
        answer_items(*MULTI_SELECT),
        flatten(links),
        array_compact(array(*single_select_items)),
    )
    is_labeled = is_in_range("score_1") & is_in_range("score_2")
    labeled_split = when(sha2("submission_id", 256) < "3", "test").otherwise("train")
    split = when(is_labeled, labeled_split).otherwise("unlabeled")
    return submissions.select(
        "submission_id", split.alias("split"), answers.alias("answers"), *SCORE_MAXIMA
    )


def fit_score_model(examples: DataFrame) -> dict[str, dict[str, float]]:
    """Fit a ridge regression per score and return its weights by answer; empty if no train rows."""
    train_df = examples.where(col("split") == "train")
    n_train = train_df.count()
    if not n_train:
        return {}
    # Safe to collect: the vocabulary size is bounded by the form's options.
    vocabulary = sorted(
        row[0] for row in train_df.select(explode("answers")).distinct().collect()
    )
    if not vocabulary:
        means = train_df.groupBy().avg(*SCORE_MAXIMA).first()
        return {score: {INTERCEPT: mean} for score, mean in zip(SCORE_MAXIMA, means)}

    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "answers", "features"
    ).transform(train_df)
    weights = {}
    for score in SCORE_MAXIMA:
        ridge = LinearRegression(
            labelCol=score, regParam=RIDGE_PENALTY / n_train, solver="normal"
        )
        model = ridge.fit(features_df)
        weights[score] = {INTERCEPT: model.intercept} | dict(
            zip(vocabulary, map(float, model.coefficients))
        )
    return weights


def predict_scores(
    examples: DataFrame, weights: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Predict each submission's scores, clamped to their valid ranges; null without a model."""
    predictions = (
        _predict_score(weights.get(score), max_score).alias(f"predicted_{score}")
        for score, max_score in SCORE_MAXIMA.items()
    )
    return examples.select("submission_id", "split", *predictions)


def _predict_score(weights: Mapping[str, float] | None, max_score: int) -> Column:
    if not weights:
        return lit(None).cast("double")
    weight_map = typed_literal(weights, "map<string,double>")
    total = aggregate(
        "answers",
        lit(weights[INTERCEPT]),
        lambda acc, x: acc + zeroifnull(weight_map[x]),
    )
    return least(greatest(total, lit(0.0)), lit(float(max_score)))
