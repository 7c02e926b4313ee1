"""Exact Jaccard similarity join that uses prefix filtering to avoid a cross join.

Tokens are sorted by ascending frequency. If two sets share ``overlap`` tokens, their first ``k``
common tokens lie within the first ``size - overlap + k`` tokens of each (Wang, Li and Feng, "Can we
beat the prefix filtering?", SIGMOD 2012). Joining on these ``k``-token signatures rather than on
single tokens keeps buckets small even with a small vocabulary. The join key also includes both set
sizes, which prunes pairs that share only a few frequent tokens.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from feedloom.operators.groups import tiled_join, with_group_aggregates
from feedloom.session import materialize

# (min overlap, max overlap, tokens per signature). Large sets use shorter signatures to limit
# the number of combinations.
SIGNATURE_LENGTHS = (
    (1, 1, 1),
    (2, 2, 2),
    (3, 12, 3),
    (13, 100, 2),
    (101, 2**31 - 1, 1),
)


def find_similar_sets(df: DataFrame, threshold: float) -> DataFrame:
    """Find left/right pairs within each block whose Jaccard similarity is at least ``threshold``.

    ``df`` must have ``id``, ``is_left``, ``block`` and ``words``. Rows with a null block or no
    tokens never match. Returns ``left_id``, ``right_id`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    records_df = materialize(_with_set_ids(df))
    # Deduplicate token sets so that rows with the same tokens are compared only once.
    sets_df = materialize(_sort_tokens_by_frequency(records_df.drop("id").distinct()))

    signatures_df = materialize(_build_join_keys(sets_df, ratio))
    join_keys = ["block", "signature", "left_size", "right_size"]
    left_df = signatures_df.where("is_left").select(
        *join_keys, col("set_id").alias("left_set")
    )
    right_df = signatures_df.where("NOT is_left").select(
        *join_keys, col("set_id").alias("right_set")
    )
    candidates_df = (
        tiled_join(left_df, right_df, join_keys)
        .select("left_set", "right_set")
        .distinct()
    )

    overlap = F.size(array_intersect("left_words", "right_words"))
    union_size = F.size("left_words") + F.size("right_words") - overlap
    matches_df = materialize(
        candidates_df.join(_alias_join_side(sets_df, "left", "words"), "left_set")
        .join(_alias_join_side(sets_df, "right", "words"), "right_set")
        .where(
            overlap.cast("long") * ratio.denominator
            >= union_size.cast("long") * ratio.numerator
        )
        .select("left_set", "right_set", (overlap / union_size).alias("similarity"))
    )
    left_matches_df = materialize(
        tiled_join(matches_df, _alias_join_side(records_df, "left", "id"), ["left_set"])
    )
    pairs_df = tiled_join(
        left_matches_df, _alias_join_side(records_df, "right", "id"), ["right_set"]
    )
    return pairs_df.select("left_id", "right_id", "similarity")


def _with_set_ids(df: DataFrame) -> DataFrame:
    tokens = sort_array(array_distinct("words"))
    set_json = to_json(struct("is_left", "block", "words"))
    return (
        df.where(col("block").isNotNull() & (F.size("words") > 0))
        .select("id", "is_left", "block", tokens.alias("words"))
        .withColumn("set_id", unhex(sha2(set_json, 256)))
    )


def _sort_tokens_by_frequency(sets_df: DataFrame) -> DataFrame:
    tokens_df = sets_df.select(
        "set_id", "is_left", "block", explode("words").alias("word")
    )
    counts_df = with_group_aggregates(
        tokens_df, ["word"], {"uses": (F.sum, lit(1))}, ["set_id"]
    )
    sorted_tokens = sort_array(collect_list(struct("uses", "word")))
    return counts_df.groupBy("set_id", "is_left", "block").agg(
        sorted_tokens["word"].alias("words")
    )


def _build_join_keys(sets_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per set, signature and candidate size class that the signature can match."""
    size = F.size("words").cast("long")
    min_size = ceil(size * ratio.numerator / ratio.denominator)
    max_combined_size = (
        col("reach") * (ratio.numerator + ratio.denominator) / ratio.numerator
    )
    max_size = floor(max_combined_size) - size
    size_class = _size_class(size)
    partner_class = col("partner")
    is_left = col("is_left")
    return (
        sets_df.select(
            "*",
            inline(_build_signatures(col("words"), least_overlap=min_size.cast("int"))),
        )
        .where(min_size <= max_size)
        .withColumn(
            "partner", explode(sequence(_size_class(min_size), _size_class(max_size)))
        )
        .select(
            "set_id",
            "is_left",
            "block",
            "signature",
            when(is_left, size_class).otherwise(partner_class).alias("left_size"),
            when(is_left, partner_class).otherwise(size_class).alias("right_size"),
        )
    )


def _size_class(size: Column) -> Column:
    """Bucket a set size: one class per size up to 16, then four classes per doubling."""
    return when(size <= 16, size).otherwise(floor(4 * log2(size)))


def _build_signatures(tokens: Column, least_overlap: Column) -> Column:
    """Build prefix signatures for every overlap that a match with this set could require.

    A signature's ``reach`` is the maximum overlap if its tokens are the first the two sets share.
    """
    size = F.size(tokens)

    def build_for_length(min_overlap: int, max_overlap: int, length: int) -> Column:
        def build_for_last_token(token: Column, index: Column) -> Column:
            overlap_bound = (size - index - 1 + length).cast("long").alias("reach")
            hashes = _combinations_ending_with(tokens, token, index, length)
            return transform(
                hashes, lambda h: struct(h.alias("signature"), overlap_bound)
            )

        prefix = F.slice(
            tokens, 1, size - greatest(least_overlap, lit(min_overlap)) + length
        )
        applies = (size >= min_overlap) & (least_overlap <= max_overlap)
        return when(
            applies, flatten(transform(prefix, build_for_last_token))
        ).otherwise(array())

    return concat(*(build_for_length(*rule) for rule in SIGNATURE_LENGTHS))


def _combinations_ending_with(
    tokens: Column, last_token: Column, index: Column, length: int
) -> Column:
    """Hash every combination of ``length`` tokens that ends with the token at ``index``."""
    if length == 1:
        return array(xxhash64(last_token))
    prefix_hashes = transform(
        F.slice(tokens, 1, index),
        lambda token, position: _combinations_ending_with(
            tokens, token, position, length - 1
        ),
    )
    return transform(flatten(prefix_hashes), lambda h: xxhash64(h, last_token))


def _alias_join_side(df: DataFrame, side: str, column: str) -> DataFrame:
    side_df = df.where(col("is_left") == (side == "left")).select("set_id", column)
    return side_df.toDF(f"{side}_set", f"{side}_{column}")
