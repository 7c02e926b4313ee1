"""Segment respondents by their multi-select answers using k-means."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_position,
    col,
    concat_ws,
    count,
    lit,
    regexp_extract_all,
    transform,
    when,
    zip_with,
)

from feedloom.functions.constants import typed_literal, string_array_literal
from feedloom.operators.groups import evaluate_once
from feedloom.operators.kmeans import fit_kmeans, nearest_centre
from feedloom.session import create_local_dataframe, materialize
from feedloom.sources.form import MULTI_SELECT, Form


class Segmentation:
    """Submission segments and their profiles, numbered from 1 in descending order of size.

    A submission's *pattern* is a multi-hot string with one digit per option. The model is fit on
    distinct patterns weighted by submission count. Results are deterministic across environments.
    """

    def __init__(
        self, submissions: DataFrame, form: Form, n_segments: int = 4, starts: int = 40
    ):
        self._options = [
            (q, option) for q in MULTI_SELECT for option in form.options(q)
        ]
        flags = (_encode_selections(form, question) for question in MULTI_SELECT)
        answers = materialize(
            submissions.select("submission_id", concat_ws("", *flags).alias("pattern"))
        )
        self._members = _assign_clusters(answers, n_segments, starts)
        self._segments = sorted(
            _describe_clusters(self._members),
            key=lambda row: (-row.segment_size, row.lowest_id),
        )

    def members(self) -> DataFrame:
        """Return each submission's segment, segment size and squared distance to the centroid."""
        segment_by_cluster = typed_literal(
            {
                row.cluster: {
                    "segment": segment_id,
                    "segment_size": row.segment_size,
                    "mean": row.mean,
                }
                for segment_id, row in enumerate(self._segments, start=1)
            },
            "map<string, struct<segment int, segment_size long, mean array<double>>>",
        )
        segment_info = segment_by_cluster[col("cluster").cast("string")]
        squared_diffs = zip_with(
            _pattern_to_vector(),
            segment_info.mean,
            lambda value, mean: F.pow(value - mean, 2),
        )
        return self._members.select(
            "submission_id",
            segment_info.segment.alias("segment"),
            segment_info.segment_size.alias("segment_size"),
            aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
                "squared_distance"
            ),
        )

    def profiles(self) -> DataFrame:
        """Return the ``share`` of each segment that selected each option."""
        rows = (
            {
                "segment": segment_id,
                "segment_size": row.segment_size,
                "question": question,
                "option_code": option.code,
                "share": share,
            }
            for segment_id, row in enumerate(self._segments, start=1)
            for (question, option), share in zip(self._options, row.mean)
        )
        schema = "segment int, segment_size long, question string, option_code string, share double"
        return create_local_dataframe(self._members.sparkSession, rows, schema)


def _encode_selections(form: Form, question: str) -> Column:
    return transform(
        form.code_array(question),
        lambda code: when(array_contains(question, code), "1").otherwise("0"),
    )


def _pattern_to_vector() -> Column:
    return regexp_extract_all("pattern", lit("."), 0).cast("array<double>")


def _assign_clusters(answers: DataFrame, n_clusters: int, starts: int) -> DataFrame:
    """Add ``cluster``, with ``n_clusters`` distinct values if there are enough distinct patterns."""
    patterns_df = materialize(answers.groupBy("pattern").count())
    n_patterns = patterns_df.count()
    if n_patterns <= n_clusters:
        sorted_patterns = string_array_literal(
            sorted(row.pattern for row in patterns_df.collect())
        )
        return answers.withColumn(
            "cluster", array_position(sorted_patterns, col("pattern"))
        )

    points_df = patterns_df.select(
        _pattern_to_vector().alias("point"), col("count").alias("weight")
    )
    cluster = nearest_centre(
        col("point"), fit_kmeans(materialize(points_df), n_clusters, starts)
    )
    vectorized_df = evaluate_once(answers, point=_pattern_to_vector())
    clustered_df = materialize(
        vectorized_df.withColumn("cluster", cluster).drop("point")
    )
    n_empty_clusters = n_clusters - clustered_df.select("cluster").distinct().count()
    for new_cluster in range(n_clusters, n_clusters + n_empty_clusters):
        clustered_df = _fill_empty_cluster(clustered_df, new_cluster)
    return clustered_df


def _fill_empty_cluster(clustered_df: DataFrame, new_cluster: int) -> DataFrame:
    """Fill a cluster left empty by k-means with one pattern from a multi-pattern cluster."""
    multi_pattern_df = (
        clustered_df.groupBy("cluster")
        .agg(F.min("pattern").alias("first"), F.max("pattern").alias("last"))
        .where(col("first") != col("last"))
    )
    should_reassign = col("pattern") == multi_pattern_df.agg(F.max("last")).first()[0]
    return clustered_df.withColumn(
        "cluster", when(should_reassign, new_cluster).otherwise(col("cluster"))
    )


def _describe_clusters(members: DataFrame) -> list[Row]:
    """Collect each cluster's size, lowest submission id and centroid.

    Sums of zeros and ones are exact, so the centroids do not depend on row order.
    """
    totals_df = members.groupBy("cluster").agg(
        count("*").alias("segment_size"),
        F.min("submission_id").alias("lowest_id"),
        Summarizer.numNonZeros(array_to_vector(_pattern_to_vector())).alias("selected"),
    )
    mean = transform(
        vector_to_array(col("selected")), lambda n: n / col("segment_size")
    )
    return totals_df.withColumn("mean", mean).drop("selected").collect()
