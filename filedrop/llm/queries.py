"""Queries that apply the corpus operators to a directory of tables and return one row per document or chunk."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.llm.decontamination import find_benchmark_items
from filedrop.llm.jaccard import near_duplicate_classes
from filedrop.llm.language import identify_languages, train_language_model
from filedrop.llm.packing import pack_by_retrieval
from filedrop.llm.pii import DISCOVERED_KIND, PII_FORMATS, find_personal_data
from filedrop.llm.quality import score_quality
from filedrop.llm.substrings import remove_repeated_passages
from filedrop.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

_IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", f"{_IS_HOLDOUT} AS held_out"
    )
    predictions_df = identify_languages(
        docs.drop("lang"), train_language_model(docs.where("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "array_join(languages.lang, ',') mixture",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII spans by kind, and list both the validated and the pattern-discovered spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    validated_spans = f"filter(spans, span -> span.kind <> '{DISCOVERED_KIND}')"
    return find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(count_spans_sql(kind) for kind in PII_FORMATS if kind != DISCOVERED_KIND),
        f"sha2({format_spans_sql(validated_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql(DISCOVERED_KIND),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and report the match count and closest item."""
    docs = read_table(spark, data_dir, "documents")
    matches_df = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    contaminated_df = matches_df.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.expr("min(struct(distance, item_id)) AS closest")
    )
    return (
        docs.select("doc_id")
        .join(contaminated_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "zeroifnull(n) AS n_matches",
            "closest.*",
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they are long enough, not mostly repetition, and have a quality of at least 0.5."""
    fails_base_filter = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *signal_cols,
        f"{fails_base_filter} AS base_failed",
        f"NOT {fails_base_filter} AND quality >= 0.5 AS kept",
        "quality",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, and return each chunk with a checksum of its token ids."""
    chunks_df = pack_by_retrieval(
        read_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT_ID
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def tokenizer_path() -> str:
    """Return the path of the packing tokenizer, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
