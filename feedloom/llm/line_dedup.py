"""Remove boilerplate lines that appear on many different sites, such as notices and menus.

Distinct sites per line are estimated with a HyperLogLog sketch, whose size is fixed regardless of
how common the line is. Exact counts are computed only for lines whose estimate is too close to the
threshold to be reliable. Only built-in Spark expressions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedloom.llm.columns import doc_id, trimmed, unique_column_name
from feedloom.operators.groups import skew_aware_join
from feedloom.session import materialize

MIN_SITES = 5
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
STANDARD_ERRORS = 6

# Columns that distinguish occurrences of the same line.
OCCURRENCE_KEY = ("row", "line_no")


def remove_boilerplate_lines(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    spare_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    report: str = "removed_lines",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text``.

    All rows and columns are preserved. The column named by ``report`` is added or replaced with the
    zero-based numbers of the removed lines. Lines are split on ``\\n`` and compared by a 64-bit
    hash after trimming whitespace; blank lines are always kept. With ``spare_first``, a line is
    kept in the lowest ``doc_id`` containing it, preserving one copy of a widely mirrored article.

    Null text stays null, text with all its lines removed becomes empty, and texts are never
    truncated. Rows with a null site are cleaned but do not contribute to site counts. Rows with a
    null id and duplicate rows are cleaned normally. Empty input produces empty output.
    """
    row_key = struct(doc_id(), xxhash64("text").alias("text_hash"))
    lines = materialize(_line_occurrences(documents, row_key, site))
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits).drop("n_sites")
    matches = skew_aware_join(lines, boilerplate, ["line"], spread_by=OCCURRENCE_KEY)
    if spare_first:
        matches = matches.where(~col("row.doc_id").eqNullSafe(col("first_doc_id")))

    key_col = unique_column_name(documents, "row")
    removed_col = unique_column_name(documents, f"found_{report}".lower())
    removals = matches.groupBy(col("row").alias(key_col)).agg(
        collect_set("line_no").alias(removed_col)
    )
    text = col("text").cast("string")
    cleaned = when(isnull(removed_col), text).otherwise(
        _remove_lines(text, col(removed_col))
    )
    removed = sort_array(coalesce(removed_col, array().cast("array<int>")))
    return (
        documents.join(removals, row_key == col(key_col), "left")
        .withColumns({"text": cleaned, report: removed})
        .drop(key_col, removed_col)
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line`` hashes on ``min_sites`` or more sites, with ``n_sites`` and ``first_doc_id``."""
    margin = max(STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites, 1)
    estimates = materialize(
        lines.groupBy("line")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
            F.min("row.doc_id").alias("first_doc_id"),
        )
        .where(col("n_sites") >= min_sites - margin)
    )
    is_above_margin = col("n_sites") > min_sites + margin
    borderline = estimates.where(~is_above_margin).drop("n_sites")
    exact_counts = (
        skew_aware_join(lines, borderline, ["line"], spread_by=OCCURRENCE_KEY)
        .groupBy("line", "first_doc_id")
        .agg(count_distinct("site").alias("n_sites"))
        .where(col("n_sites") >= min_sites)
    )
    return estimates.where(is_above_margin).unionByName(exact_counts)


def _line_occurrences(
    documents: DataFrame, row_key: Column, site: Column | str
) -> DataFrame:
    rows = documents.select(row_key, site, col("text").cast("string")).toDF(
        "row", "site", "text"
    )
    hashes = transform(
        transform(split("text", "\n"), trimmed),
        lambda line: when(line != "", xxhash64(line)),
    )
    site_hash = when(isnotnull("site"), xxhash64("site")).alias("site")
    lines = rows.select("row", site_hash, posexplode(hashes).alias("line_no", "line"))
    return lines.where(isnotnull("line"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    # Wrap the lines in a single-element array so the text is split once, not once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
