"""Test mixed-language identification on synthetic languages and held-out documents."""

import random
import zlib

import pytest

from filedrop.llm import queries
from filedrop.llm.language import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import DOCS_SCHEMA, get_sample_dir, add_conflicting_columns
from tests.support import read_table_rows

LABELLED_SCHEMA = "lang STRING, text STRING"
SYLLABLES = {
    "aa": "ka ta na mi lo re",
    "bb": "sch ung ei ter re ach",
    "cc": "да не по ст ра ов",
}


def prose(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture
def model(table):
    rng = random.Random(0)
    rows = [(lang, prose(rng, lang, 300)) for lang in SYLLABLES for _ in range(10)]
    return train_language_model(
        table(
            LABELLED_SCHEMA,
            *rows,
            rows[0],
            (None, "unlabelled"),
            ("dd", "12 34"),
            ("aa", None),
        )
    )


def test_identifies_languages_and_proportions_in_mixed_texts(table, model):
    rng = random.Random(1)
    mixtures = [
        {"aa": 200},
        {"cc": 1},
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
    ]
    mixtures += [{"bb": 200_000, "cc": 20_000}]
    texts = [
        " ".join(prose(rng, *part) for part in mixture.items()).upper()
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(table(DOCS_SCHEMA, *enumerate(texts)), model)
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    for row, mixture in zip(predictions, mixtures, strict=True):
        expected_shares = [count / sum(mixture.values()) for count in mixture.values()]
        assert [lang for lang, _ in row.languages] == list(
            mixture
        ) and row.lang_pred == next(iter(mixture))
        assert [share for _, share in row.languages] == pytest.approx(
            expected_shares, abs=0.03
        )
        assert 0 < row.score <= row.languages[0].share


def test_penalty_suppresses_language_of_single_foreign_word(table, model):
    docs_df = table(DOCS_SCHEMA, (1, prose(random.Random(2), "aa", 100) + " дане"))
    assert [
        len(identify_languages(docs_df, model, penalty).first().languages)
        for penalty in (8, 0)
    ] == [1, 2]


def test_texts_without_letters_are_undetermined(table, model):
    assert model.languages == ["aa", "bb", "cc"]
    rows = [(None, None), (1, ""), (1, ""), (2, "12 + 3"), (3, "😀 … ½")]
    predictions = identify_languages(
        add_conflicting_columns(table(DOCS_SCHEMA, *rows)), model
    ).collect()
    assert [(row.lang_pred, row.score, row.languages) for row in predictions] == [
        ("und", 0, [])
    ] * 5
    assert {row["odd.name"] for row in predictions} == {"extra"}


def test_empty_tables(table, model):
    assert identify_languages(table(DOCS_SCHEMA), model).collect() == []
    assert (
        identify_languages(
            table(DOCS_SCHEMA, (1, "words")),
            train_language_model(table(LABELLED_SCHEMA)),
        )
        .first()
        .lang_pred
        == "und"
    )


def test_training_rejects_too_many_distinct_labels(table):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            table(LABELLED_SCHEMA, *((str(i), "a") for i in range(MAX_LANGUAGES + 1)))
        )


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(get_sample_dir(), "documents")
    }
    predictions = queries.document_languages(spark, get_sample_dir()).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )
