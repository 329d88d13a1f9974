"""Predefined corpus jobs over a folder of Parquet tables; each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from orderloom.functions.crypto import SecretKey
from orderloom.llm import extraction, packing
from orderloom.llm.chat import expand_replies
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.lines import remove_repeated_lines
from orderloom.llm.repetition import score_repetition
from orderloom.llm.reputation import classify_urls
from orderloom.llm.simhash import find_near_duplicate_groups
from orderloom.llm.substrings import remove_repeated_passages
from orderloom.llm.surrogates import replace_entities
from orderloom.llm.tokens import resolve_tokenizer_path
from orderloom.llm.urls import ALLOW, BLOCK, UrlRule
from orderloom.operators.skew import lookup_join
from orderloom.settings import get_required_setting
from orderloom.sources.parquet import materialize

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted training example per assistant reply, with its trainable span."""
    return expand_replies(read(spark, data_dir, "conversations"))


def remaining_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 50-word passages that appear in an earlier one."""
    return remove_repeated_passages(read(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's removal counts and text digest."""
    return remaining_texts(spark, data_dir).select(
        "doc_id",
        "n_words",
        "n_removed",
        _words_digest(col("text")).alias("kept_sha256"),
        size("removed_spans").cast("long").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation."""
    pages, documents, labels = (
        read(spark, data_dir, t) for t in ("pages", "documents", "labels")
    )
    return classify_urls(pages, label_pages(pages, documents, labels), URL_RULES)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read(spark, data_dir, "pages")
    weights = extraction.fit_weights(extraction.build_pseudo_labels(pages))
    return extraction.extract_main_text(pages, weights)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return build_packing_index(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequences with their token ids."""
    packed_chunks = packing.pack_chunks(
        _build_document_chunks(read(spark, data_dir, "documents")), SEQUENCE_TOKENS
    )
    return packing.assemble_sequences(
        packed_chunks, SEQUENCE_TOKENS, pad_id=END_OF_DOCUMENT
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition signals and whether it passes the filter."""
    return score_repetition(read(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "covered_chars", "longest_repeat"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark question, with the matching question."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each document."""
    return remove_repeated_lines(read(spark, data_dir, "documents")).drop(
        "removed_lines"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the key in ``secret.surrogate``."""
    key = SecretKey(spark, get_required_setting(spark, "secret.surrogate").encode())
    return replace_entities(read(spark, data_dir, "documents"), key)


def build_packing_index(documents: DataFrame) -> DataFrame:
    """Return the packed document chunks, each with a checksum in place of its token ids."""
    chunks = _build_document_chunks(documents).select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS)


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``is_bad`` for pages whose article text matches a labelled document.

    Page ids and document ids are unrelated, so the join key is a content hash. A text is bad if any
    of its duplicates has a low-quality or toxic label; inconclusive labels are ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        expr("max(quality = 0 OR toxic = 1) AS is_bad")
    )
    content_labels = (
        documents.filter(col("text").rlike(r"\S"))
        .select("doc_id", _words_digest(col("text"), "(?U)").alias("content"))
        .join(doc_labels, "doc_id")
        .groupBy("content")
        .agg(F.max("is_bad").alias("is_bad"))
    )
    body = extraction.extract_marked_article(pages.sparkSession, with_headings=False)
    articles = materialize(
        pages.select("url", sha2(body, 256).alias("content")), "articles"
    )
    label_lookup = materialize(content_labels, "labelled-texts")
    return lookup_join(articles, label_lookup, ["content"], "inner", ["url"]).select(
        "url", "is_bad"
    )


def _build_document_chunks(documents: DataFrame) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    return packing.chunk_documents(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def _words_digest(text: Column, flags: str = "") -> Column:
    """Return the SHA-256 of the text's words joined by single spaces."""
    return sha2(trim(regexp_replace(text, rf"{flags}\s(?:\s++|(?<! ))", " ")), 256)
