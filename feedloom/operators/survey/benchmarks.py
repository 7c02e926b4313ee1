"""Benchmarks of answers and scores across sectors, peer groups and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    inline,
    try_divide,
    unix_seconds,
    when,
)

from feedloom.functions.constants import typed_literal
from feedloom.operators.groups import broadcast_if_small, join_null_safe
from feedloom.operators.ordering import with_position, with_previous
from feedloom.operators.survey.scoring import is_in_range
from feedloom.session import create_local_dataframe, materialize
from feedloom.sources.form import MULTI_SELECT, Form


def compute_option_shares_by_sector(submissions_df: DataFrame, form: Form) -> DataFrame:
    """Compute each option's selection rate per sector and its ``lift`` over the overall rate.

    Counts are aggregated into one wide row per sector to avoid exploding the submissions.
    """
    options = [
        {"question": question, "option_code": option.code}
        for question in MULTI_SELECT
        for option in form.options(question)
    ]
    count_exprs = {
        f"option_{index}": count_if(
            array_contains(option["question"], option["option_code"])
        )
        for index, option in enumerate(options)
    }
    sector_counts_df = materialize(
        submissions_df.groupBy("sector").agg(
            count("*").alias("submissions"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    total, *option_totals = (
        sector_counts_df.groupBy().sum("submissions", *count_exprs).first()
    )
    for option, selected in zip(options, option_totals):
        option["overall_share"] = selected / total if total else None
    overall_shares = typed_literal(
        options,
        "array<struct<question string, option_code string, overall_share double>>",
    )
    selected = array(*count_exprs).cast("array<long>")
    share = col("selected") / col("submissions")
    return sector_counts_df.select(
        "sector",
        "submissions",
        inline(arrays_zip(overall_shares.alias("option"), selected.alias("selected"))),
    ).select(
        "sector",
        "option.question",
        "option.option_code",
        "submissions",
        "selected",
        share.alias("share"),
        "option.overall_share",
        try_divide(share, "option.overall_share").alias("lift"),
    )


def build_challenge_blocker_matrix(scored_df: DataFrame, form: Form) -> DataFrame:
    """Count the submissions that select and link each challenge-blocker pair in the form."""
    pair_keys = ["challenge", "blocker"]
    is_linked = array_contains("link.blockers", col("blocker"))
    linked_score = when(is_linked & is_in_range("score_1"), col("score_1"))
    counts_df = (
        scored_df.select(
            "blockers", "score_1", explode("challenge_links").alias("link")
        )
        .select(
            "*", "link.challenge", explode(form.code_array("blockers")).alias("blocker")
        )
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("with_challenge"),
            count_if(array_contains("blockers", col("blocker"))).alias("with_both"),
            count_if(is_linked).alias("linked"),
            avg(is_linked.cast("int")).alias("link_share"),
            avg(linked_score).alias("mean_score_1"),
        )
    )
    pairs = (
        {"challenge": challenge.code, "blocker": blocker.code}
        for challenge in form.options("challenges")
        for blocker in form.options("blockers")
    )
    pairs_df = create_local_dataframe(
        scored_df.sparkSession, pairs, "challenge string, blocker string"
    )
    return pairs_df.join(counts_df, pair_keys, "left").fillna(
        0, ["with_challenge", "with_both", "linked"]
    )


def build_score_band_cube(assessed_df: DataFrame) -> DataFrame:
    """Build a cube of submission counts and mean scores by sector, tension band and maturity band.

    ``rolled_up`` is the grouping ID: 4, 2 and 1 mark the respective dimensions as rolled up.
    """
    dimensions = ["sector", "tension_title", "maturity_title"]
    return (
        assessed_df.dropna(subset=dimensions[1:])
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("submissions"),
            avg("score_1").alias("mean_score_1"),
            avg("score_2").alias("mean_score_2"),
        )
        .select("rolled_up", *dimensions, "submissions", "mean_score_1", "mean_score_2")
    )


def compute_peer_score_ranks(scored_df: DataFrame) -> DataFrame:
    """Compute each company's score percentile ranks among peers of the same sector and size.

    Ties count as half. Ranks are computed from a histogram of score pairs, which has at most
    61 x 13 rows per peer group regardless of group size.
    """
    peer_keys = ["sector", "employees"]
    score_cols = ["score_1", "score_2"]
    valid_df = scored_df.where(is_in_range("score_1") & is_in_range("score_2"))
    valid_df = materialize(valid_df.select("submission_id", *peer_keys, *score_cols))
    peer_window = Window.partitionBy(*peer_keys)
    company_count = F.sum("count")

    def percentile_rank(score_col: str) -> Column:
        cumulative_count = company_count.over(peer_window.orderBy(score_col))
        tie_count = company_count.over(
            peer_window.orderBy(score_col).rangeBetween(0, 0)
        )
        return (cumulative_count - tie_count / 2) / company_count.over(peer_window)

    ranks_df = (
        valid_df.groupBy(*peer_keys, *score_cols)
        .count()
        .select(
            *peer_keys,
            *score_cols,
            company_count.over(peer_window).alias("peers"),
            percentile_rank("score_1").alias("tension_percentile"),
            percentile_rank("score_2").alias("maturity_percentile"),
        )
    )
    return join_null_safe(
        valid_df, broadcast_if_small(ranks_df), peer_keys + score_cols
    )


def compute_respondent_score_changes(scored_df: DataFrame) -> DataFrame:
    """Compute score and blocker changes between each respondent's consecutive submissions.

    Submissions are globally ordered and range-partitioned, so a shared respondent ID with many
    submissions is spread across partitions and does not cause skew.
    """
    order_by = ["respondent_id", "submitted_at", "submission_id"]
    columns = [*order_by, "score_1", "score_2", "blockers"]
    sorted_df = with_position(
        scored_df.select(*columns).dropna(subset=order_by), order_by
    )
    elapsed = unix_seconds("submitted_at") - unix_seconds("previous.submitted_at")
    return (
        with_previous(sorted_df, [], ["position"], columns)
        .where(col("previous.respondent_id") == col("respondent_id"))
        .select(
            "submission_id",
            "respondent_id",
            col("previous.submission_id").alias("previous_submission_id"),
            elapsed.alias("seconds_between"),
            (col("score_1") - col("previous.score_1")).alias("score_1_change"),
            (col("score_2") - col("previous.score_2")).alias("score_2_change"),
            _code_difference("blockers", "previous.blockers").alias("new_blockers"),
            _code_difference("previous.blockers", "blockers").alias("cleared_blockers"),
        )
    )


def _code_difference(left_col: str, right_col: str) -> Column:
    return array_join(array_except(left_col, right_col), ",")
