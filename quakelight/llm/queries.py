"""Queries that run each corpus operator with its production settings on the full tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelight.functions.columns import with_columns, with_columns_once
from quakelight.llm.captures import assemble_captures
from quakelight.llm.decontamination import find_contamination
from quakelight.llm.jaccard import cluster_near_duplicates
from quakelight.llm.language import fit_language_model, identify_languages
from quakelight.llm.main_text import extract_main_text
from quakelight.llm.quality import apply_quality_rules, learn_quality_rules
from quakelight.llm.tables import checkpoint, read_corpus_table
from quakelight.llm.tiered_packing import pack_in_tiers
from quakelight.llm.token_matrices import write_token_matrices
from quakelight.llm.tokens import load_tokenizer
from quakelight.llm.warc import base32_digest, read_archives, write_archives
from quakelight.sources.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k"
SEPARATOR_ID = 1
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 over their five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the 20% ``held_out`` split."""
    docs = with_columns(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "lang"
        ),
        held_out=IS_HELD_OUT,
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by a benchmark 10-gram, and a digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens.

    Returns one row per segment, with ``ids_crc32`` as a checksum of its ``token_ids``.
    """
    segments = pack_in_tiers(
        docs, load_tokenizer(docs.sparkSession, TOKENIZER), SEPARATOR_ID
    )
    return segments.selectExpr(
        *segments.columns[:3], "crc32(token_ids) AS ids_crc32", *segments.columns[3:]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the training sequences, with a checksum of its tokens."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the fixed quality rules and the rules learned from labelled documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return apply_quality_rules(docs, learn_quality_rules(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def token_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed token id matrices, and return their index.

    Without ``output``, the matrices go to a scratch directory that is deleted on exit.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = output or new_scratch_path(spark, "matrices")
    return write_token_matrices(
        docs, output_dir, load_tokenizer(spark, TOKENIZER), SEPARATOR_ID
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return one summary row per capture.

    Payload size and digest are computed from the bytes read; a revisit record takes them from the response it refers
    to. Without ``output``, the archives go to a scratch directory that is deleted on exit.
    """
    output_dir = output or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = with_columns_once(
        read_archives(spark, output_dir),
        sha1="IF(record_type = 'response', sha1(payload), NULL)",
    )
    summaries = records.selectExpr(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "sha1",
        "CAST(octet_length(payload) AS BIGINT) AS payload_bytes",
        "IF(record_type = 'metadata', CAST(payload AS STRING), NULL) AS notes",
    )
    pages = checkpoint(
        assemble_captures(summaries).selectExpr(
            r"try_cast(regexp_extract(get(metadata, 0).notes, 'page-id: (\\S+)') AS BIGINT) AS page_id",
            "response.*",
            "size(requests) + size(metadata) + 1 AS n_records",
        )
    )
    responses = pages.where("record_type = 'response'")
    revisits = pages.where("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to", "n_records"
    )
    response_lookup = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", "sha1", "payload_bytes"
    )
    resolved = responses.unionByName(
        revisits.join(response_lookup, "refers_to", "left"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        base32_digest(F.col("sha1")).alias("payload_digest"),
        "record_type",
        F.col("original").alias("refers_to"),
        "n_records",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )
