"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output
is checkpointed as Parquet on shared storage, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns, including any extra ones, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from feedloom.llm.columns import WORD_PATTERN, unique_column_name
from feedloom.llm.decontamination import drop_contaminated
from feedloom.llm.jaccard_join import drop_near_duplicates
from feedloom.llm.line_dedup import remove_boilerplate_lines
from feedloom.llm.mixing import mix_documents
from feedloom.llm.quality_rules import drop_low_quality
from feedloom.llm.queries import TRAINING_MIX
from feedloom.session import new_work_path
from feedloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail.

    Rows with a missing id or text are also dropped. Rows sharing an id are kept or dropped together.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines common to many sources, keeping each in the first document containing it.

    Documents left with no words are dropped. All other rows are kept, including those with null text.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    cleaned_df = remove_boilerplate_lines(docs, spare_first=True, report=removed_col)
    has_content = (size(removed_col) == 0) | col("text").rlike(WORD_PATTERN)
    return _update_char_count(cleaned_df.where(has_content).drop(removed_col))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (80% similarity on five-word shingles).

    Rows with no id or no words are kept. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of an item in the ``benchmark`` table.

    Rows with no id are dropped; null texts are kept. Rows sharing an id are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share.

    ``copy_no`` distinguishes copies of a document. Rows with no id or no words are excluded, and
    rows sharing an id count once.
    """
    return _update_char_count(mix_documents(docs, **TRAINING_MIX))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{work_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
