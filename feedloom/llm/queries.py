"""Queries that run the corpus operators with production settings on a directory of tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``pages`` has
``page_id``, ``url`` and ``html``; ``benchmark`` has ``item_id`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from feedloom.llm.columns import split_words
from feedloom.llm.decontamination import flag_contamination
from feedloom.llm.html_text import extract_main_text
from feedloom.llm.jaccard_join import cluster_near_duplicates
from feedloom.llm.language_id import identify_languages, train_language_model
from feedloom.llm.license_scan import scan_licenses
from feedloom.llm.line_dedup import remove_boilerplate_lines
from feedloom.llm.mixing import plan_mix, cyclic_weights
from feedloom.llm.quality_rules import judge_quality
from feedloom.llm.substring_dedup import remove_repeated_words
from feedloom.llm.suffix_dedup import remove_repeated_bytes
from feedloom.sources.tables import read_table

TRAINING_MIX = {"weights": cyclic_weights((5, 2, 1)), "budget": 1.5, "max_epochs": 2}


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and an output hash."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, tables_dir, "documents"), min_bytes=50
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the license texts and notices in each document, with their coverage and position."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of documents with three-word shingle Jaccard similarity >= 0.9."""
    documents = read_table(spark, tables_dir, "documents")
    return cluster_near_duplicates(documents, shingle_words=3, threshold=0.9)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word contribution to a mix 1.5 times the corpus, weighted 5:2:1."""
    return plan_mix(read_table(spark, tables_dir, "documents"), **TRAINING_MIX).drop(
        "passes"
    )


def repeated_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; return counts and a hash of the remaining words."""
    deduped_df = remove_repeated_words(
        read_table(spark, tables_dir, "documents"), window_words=20
    )
    digest = sha2(array_join(split_words("text"), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned_df = remove_boilerplate_lines(read_table(spark, tables_dir, "documents"))
    return cleaned_df.select(
        "doc_id", size("removed_lines").cast("long").alias("n_removed_lines"), "text"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents containing an exact or fuzzy benchmark match, and report the best match."""
    documents = read_table(spark, tables_dir, "documents")
    return flag_contamination(documents, read_table(spark, tables_dir, "benchmark"))
