"""Rule-based quality filtering for documents and their hosts.

A host whose documents mostly fail is rejected as a whole. Failure rates are shrunk towards a beta
prior fitted to all hosts, so that a small host is not rejected for a few bad documents.
Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
)

from feedloom.llm.columns import WORD_PATTERN, doc_id, text_or_empty, split_words
from feedloom.operators.groups import broadcast_if_small, evaluate_once, skew_aware_join
from feedloom.session import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Percentages are relative to a document's words or non-blank lines."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    min_mean_word_chars: int = 2
    max_mean_word_chars: int = 20
    max_host_failure_rate: float = 0.5


def judge_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host: Column | str = "source",
) -> DataFrame:
    """Return each row's quality metrics, failed rules, host status and ``kept`` flag.

    ``base_failed`` means too few words or too much repetition. ``kept`` is true if no rule fails
    and the smoothed ``host_failure_rate`` is within its threshold; values equal to a threshold
    pass. ``host`` may be an expression, such as the domain of a URL.

    Null text is treated as empty, and text is never truncated. Rows with a null host are checked
    against the document rules only and have a null host rate. Rows with a null id and duplicate
    rows are counted and returned like any other. Empty input produces empty output.
    """
    conditions = _build_failure_conditions(rules)
    metrics_df = materialize(compute_quality_metrics(documents, host)).withColumns(
        {
            "base_failed": conditions["few_words"] | conditions["repeated_words"],
            "failed_rules": array_compact(
                array(
                    *(when(condition, name) for name, condition in conditions.items())
                )
            ),
        }
    )
    host_rates_df = estimate_host_failure_rates(metrics_df, rules).select(
        "host", "host_failure_rate", "host_failed"
    )
    host_failed = coalesce("host_failed", lit(False))
    return skew_aware_join(
        metrics_df, host_rates_df, ["host"], spread_by=["doc_id"], how="left"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        ((size("failed_rules") == 0) & ~host_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        host_failed.alias("host_failed"),
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the documents that pass ``judge_quality``, with all their columns.

    Rows with a null id are dropped. Rows that share an id are all dropped if any is rejected.
    """
    rejected_df = (
        judge_quality(documents, **options).where(~col("kept")).select("doc_id")
    )
    with_id_df = documents.where(col("doc_id").isNotNull())
    return with_id_df.join(broadcast_if_small(rejected_df), "doc_id", "left_anti").to(
        documents.schema
    )


def compute_quality_metrics(
    documents: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Compute the counts used by the quality rules in a single pass, without a shuffle."""
    df = documents.select(doc_id(), host, text_or_empty()).toDF(
        "doc_id", "host", "text"
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = evaluate_once(df, words=split_words("text"), lines=lines)
    df = evaluate_once(df, windows=_extract_word_windows(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    return df.select(
        "doc_id",
        col("host").cast("string"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def estimate_host_failure_rates(
    results_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Estimate the posterior mean failure rate per ``host`` from the ``failed_rules`` column."""
    failure_count = count_if(size("failed_rules") > 0)
    host_counts_df = materialize(
        results_df.where(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), failure_count.alias("failed"))
    )
    mean, strength = _fit_prior(host_counts_df)
    rate = (col("failed") + mean * strength) / (col("documents") + strength)
    return host_counts_df.withColumns(
        {"host_failure_rate": rate, "host_failed": rate > rules.max_host_failure_rate}
    )


def _fit_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit the beta prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally regardless of size. The sampling variance expected for their sizes
    is subtracted, leaving the true between-host variance.
    """
    rate = col("failed") / col("documents")
    mean, variance, mean_inverse_size = host_counts_df.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return round(mean, 12), round(min(max(strength, min_strength), max_strength), 6)


def _build_failure_conditions(rules: QualityRules) -> dict[str, Column]:
    n_words = col("n_words")
    n_lines = col("n_lines")
    word_chars = col("word_chars")
    return {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": 100 * col("n_symbols") > rules.max_symbol_percent * n_words,
        "repeated_lines": 100 * col("n_dup_lines")
        > rules.max_dup_line_percent * n_lines,
        "word_length": ~word_chars.between(
            rules.min_mean_word_chars * n_words, rules.max_mean_word_chars * n_words
        ),
    }


def _extract_word_windows(words: Column) -> Column:
    """Extract word n-grams as strings. Each match captures one by lookahead and consumes a word."""
    word_pattern = "[^ ]++"
    pattern = rf"\G(?=({' '.join([word_pattern] * REPEAT_WINDOW)})){word_pattern} "
    return regexp_extract_all(array_join(words, " "), lit(pattern), 1)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes equal windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                get(sorted_windows, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    # Wrap the array in a single-element array so it is evaluated once, not once per element.
    count = transform(
        transform(array(sort_array(indexed_windows)), find_duplicate_starts),
        count_covered_words,
    )[0]
    return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)
