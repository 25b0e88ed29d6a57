"""Test that retries after mid-task failures do not change results. The texts and email addresses are synthetic."""

import random

import pytest
from pyspark import TaskContext

from filedrop.llm.decontamination import find_benchmark_items
from filedrop.llm.jaccard import near_duplicate_classes
from filedrop.llm.language import identify_languages, train_language_model
from filedrop.llm.packing import pack_by_retrieval
from filedrop.llm.pii import find_personal_data
from filedrop.llm.quality import score_quality
from filedrop.llm.queries import END_OF_DOCUMENT_ID, tokenizer_path
from filedrop.llm.substrings import remove_repeated_passages
from tests.llm.test_language import prose

OPERATORS = {
    "languages": lambda docs_df: identify_languages(
        docs_df, train_language_model(docs_df)
    ),
    "near_duplicates": near_duplicate_classes,
    "repeated_passages": lambda docs_df: remove_repeated_passages(docs_df, window=20),
    "personal_data": find_personal_data,
    "leaks": lambda docs_df: find_benchmark_items(
        docs_df, docs_df.selectExpr("doc_id item_id", "left(text, 99) text")
    ),
    "quality": score_quality,
    "packing": lambda docs_df: pack_by_retrieval(
        docs_df, tokenizer_path(), END_OF_DOCUMENT_ID, window=256
    ),
}


def fail_first_attempt(batches):
    """Yield half a batch and then raise on a task's first attempt; pass batches through on retries."""
    for batch in batches:
        if TaskContext.get().attemptNumber() == 0:
            yield batch[: len(batch) // 2 + 1]
            raise ConnectionError("the task was lost")
        yield batch


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(table, operator):
    rng, langs = random.Random(0), ["aa", "bb"] * 10
    texts = [
        f"{prose(rng, lang, 80)} kata{i}@mail.example" for i, lang in enumerate(langs)
    ]
    texts += [texts[0], f"{texts[1]} kata"]
    docs_df = table(
        "doc_id BIGINT, text STRING, lang STRING",
        *zip(range(len(texts)), texts, langs * 2),
    )
    expected = sorted(operator(docs_df).collect())
    assert (
        expected
        and sorted(
            operator(docs_df.mapInArrow(fail_first_attempt, docs_df.schema)).collect()
        )
        == expected
    )
