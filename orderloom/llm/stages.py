"""Pipeline stages that wrap the corpus operators; each takes ``(spark, documents, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderloom.llm import queries
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.lines import deduplicate_document_lines
from orderloom.llm.repetition import drop_repetitive
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.sources.files import StagingPath, create_scratch_folder
from orderloom.sources.parquet import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short or repetitive, including null and empty ones."""
    return drop_repetitive(documents)


def line_dedup(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, drop documents left empty, and recompute ``n_chars``."""
    deduplicated = deduplicate_document_lines(documents)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group."""
    return drop_near_duplicates(documents)


def decontamination(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a question from the ``benchmark`` table."""
    return drop_contaminated(documents, queries.read(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences, and return one row per chunk."""
    return queries.build_packing_index(documents)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Apply named stages to the ``documents`` table, materializing each result for the next stage.

    A stage's table is removed once the next one is written, so at most two copies exist at a time.
    """
    folder = create_scratch_folder(spark, "corpus")
    documents = queries.read(spark, data_dir, "documents")
    previous_path = None
    for name, stage in stages:
        current_path = StagingPath(folder, name)
        documents = write_table(
            stage(spark, documents, data_dir), current_path.location
        ).rows
        if previous_path:
            previous_path.discard()
        previous_path = current_path
    return documents
