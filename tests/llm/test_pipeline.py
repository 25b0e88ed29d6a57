"""Test the effect of each corpus pipeline stage. The texts and the email address in them are synthetic."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from filedrop.llm import packing
from filedrop.llm.frames import store
from filedrop.llm.queries import tokenizer_path
from tests.llm.corpora import add_conflicting_columns
from tests.llm.test_language import prose
from tests.support import track_join_row_counts

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_filters_or_modifies_only_expected_documents(spark, table, tmp_path):
    rng = random.Random(0)
    texts = {n: prose(rng, "aa" if n % 2 else "bb", 200) for n in range(20)}
    benchmark_item = prose(rng, "aa", 30)
    texts |= {
        21: texts[1],
        23: texts[3] + " kata",
        25: f"{prose(rng, 'aa', 99)} {benchmark_item}",
        26: None,
        27: "1 2 3",
    }
    texts[5] += " kata@mail.example"
    rows = [
        (n, text, "aa" if n % 2 else "bb", None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = add_conflicting_columns(
        table(
            DOCUMENTS_SCHEMA,
            *rows,
            rows[0],
            (None, prose(rng, "aa", 50), None, None, None),
        )
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table("item_id BIGINT, text STRING", (1, benchmark_item)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        doc_ids_by_stage.append(
            sorted(
                -1 if row.doc_id is None else row.doc_id for row in docs_df.collect()
            )
        )
        assert docs_df.dtypes == input_dtypes
    clean_ids = list(range(20))
    assert doc_ids_by_stage == [
        [-1, 0, *clean_ids, 21, 23, 25],
        [*clean_ids, 25],
        clean_ids,
        clean_ids,
    ]
    texts[5] = texts[5].replace("kata@mail.example", "<EMAIL>")
    for row in docs_df.collect():
        assert (row.text, row.n_chars, row.spans) == (
            texts[row.doc_id],
            len(row.text),
            "extra",
        )

    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    packed_tokens = np.frombuffer(
        b"".join(segment.ids for segment in sorted(segments)), "<u4"
    ).tolist()
    assert packed_tokens == [
        token for n in clean_ids for token in [*tokenizer.encode(texts[n]).ids, 2]
    ]


def test_empty_tables(spark, table, tmp_path):
    table(DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table("item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_without_labels_keeps_texts_with_letters(spark, table):
    docs_df = table(
        DOCUMENTS_SCHEMA, (1, "words", None, None, None), (2, "12", None, None, None)
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(
            spark, docs_df, ""
        ).collect()
    ] == [1]


def test_packing_joins_per_document_are_bounded_with_many_blocks(
    spark, table, monkeypatch
):
    monkeypatch.setattr(packing, "BLOCK_PLACES", 8)
    monkeypatch.setattr(packing, "LEAST_DEPTH", 8)
    rng = random.Random(0)
    join_row_counts = track_join_row_counts(monkeypatch)
    texts = [
        " ".join(rng.choices("cat dog red blue one two".split(), k=1100))
        for _ in range(28)
    ]
    docs_df = table(
        DOCUMENTS_SCHEMA, *((n, text, None, None, None) for n, text in enumerate(texts))
    )
    segments = corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    assert sum(segment.length for segment in segments) == 1101 * len(texts)
    assert sum(join_row_counts) < 6 * len(texts)
