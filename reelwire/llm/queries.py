"""Queries that run the corpus operators with their default settings on a directory of tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) and `benchmark`
(item_id, text). Every query returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.llm import merge_dropout, quality_ledger
from reelwire.llm.decontamination import find_contamination
from reelwire.llm.jaccard_join import cluster_near_duplicates
from reelwire.llm.language_id import fit_language_model, identify_language
from reelwire.llm.licence_scan import build_index, scan_licences
from reelwire.llm.licence_texts import FAMILY_PHRASES
from reelwire.llm.pseudo_likelihood import fit_masked_model, score_documents
from reelwire.llm.secret_scan import SECRET_PATTERNS, find_secrets
from reelwire.llm.site_templates import extract_text, learn_templates
from reelwire.llm.warc import read_warc, write_warc
from reelwire.scratch import resolve_output_folder
from reelwire.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema, since a corpus often has more columns than the operators need."""
    return spark.read.parquet(table_path(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_text(pages, learn_templates(pages))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_chars",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and best match score. The `base` columns cover licence family phrases."""
    docs = read_corpus_table(spark, data_dir, "documents")
    family_matches = F.filter(
        "licences",
        lambda match: match.label.isin([family.label for family in FAMILY_PHRASES]),
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches.label)), ",")

    return scan_licences(docs, build_index(docs)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches.word).alias("first_word"),
        F.array_max(family_matches.word).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("licences")).alias("labels"),
        F.nvl(F.array_max("licences.coverage"), F.lit(0.0)).alias("score"),
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with merge dropout, and flag whether they decode losslessly."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = merge_dropout.encode(docs, merge_dropout.Vocabulary(model_path))
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, fit_masked_model(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, with flags for failing the minimal policy and passing the standard one."""
    ledger = quality_ledger.write_ledger(
        read_corpus_table(spark, data_dir, "documents")
    )
    return quality_ledger.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_ledger.MINIMAL.failures() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return the record metadata."""
    warc_dir = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )
    return read_warc(spark, warc_dir).select(*columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of those that match a known pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
