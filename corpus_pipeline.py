"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage
except the last preserves its input schema, including extra columns. All stages accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.llm.decontamination import find_benchmark_items
from filedrop.llm.frames import (
    broadcast_if_small,
    columns_except,
    deduplicate_documents,
    store,
    materialize_result,
)
from filedrop.llm.jaccard import near_duplicate_classes
from filedrop.llm.language import identify_languages, train_language_model
from filedrop.llm.packing import pack_by_retrieval
from filedrop.llm.pii import find_personal_data, redact
from filedrop.llm.queries import END_OF_DOCUMENT_ID, tokenizer_path
from filedrop.scratch import workspace
from filedrop.session import build_session
from filedrop.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one known language, including null texts and texts without letters.

    The model is trained on documents with a ``lang`` label. If there are none, languages cannot be
    identified and every text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Texts without words are never treated as duplicates. Rows that share an id are deduplicated by
    keeping the maximum text, and rows with a null id are dropped.
    """
    docs = deduplicate_documents(docs)
    clusters = near_duplicate_classes(docs, shingle_words=5, threshold=0.8)
    return _exclude_documents(docs, clusters.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, and all rows with the same id (null-safe)."""
    return _exclude_documents(
        docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed. No rows are dropped."""
    redacted = redact(
        find_personal_data(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(text <=> row.text, row.n_chars, length(text))")
        )
    return redacted.select(F.inline(F.array(row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of a 4096-token sequence, with its ``ids`` and checksum. Null text counts as empty."""
    return pack_by_retrieval(docs, tokenizer_path(), END_OF_DOCUMENT_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(store(rejected.select("doc_id")))
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "anti"
    ).select(columns_except(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""

    def apply_stages() -> DataFrame:
        docs, (*cleaning_stages, (_, final_stage)) = (
            read_table(spark, sf_dir, "documents"),
            STAGES,
        )
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args, spark = parser.parse_args(), build_session()
    with workspace(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
