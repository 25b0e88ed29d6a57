"""Test PII detection against reference regular expressions. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

from filedrop.llm import pii, queries
from filedrop.llm.pii import DISCOVERED_KIND, find_personal_data, redact
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_sample_dir,
    add_conflicting_columns,
)
from tests.support import read_table_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_validated_spans_match_reference_regexes(table):
    rng = random.Random(0)
    fragments = [
        *"a_.@-+ (0😀\n",
        "b@c.d",
        "1.2",
        ".255",
        ".256",
        ".0000000000007",
        "4111 1111-1111 1111",
        "+1 (555) 010",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "é x@y.example " * 20_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, "a@b.c")]
    results = find_personal_data(
        add_conflicting_columns(table(DOCS_SCHEMA, *rows))
    ).collect()
    assert len(results) == len(rows) and {row.key for row in results} == {"extra"}
    for row in results:
        validated_spans = [
            tuple(span) for span in row.spans if span.kind != DISCOVERED_KIND
        ]
        assert validated_spans == brute_force_pii_spans(row.text), row.text
        for _, start, end in row.spans[len(validated_spans) :]:
            assert all(
                end <= other_start or other_end <= start
                for _, other_start, other_end in validated_spans
            )


def test_long_runs_avoid_stack_overflow_and_quadratic_time(table):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a-" * 200_000 + " 1",
        "a@b" + ".c" * 100_000,
    ]
    results = (
        find_personal_data(table(DOCS_SCHEMA, *enumerate(texts)))
        .orderBy("doc_id")
        .select("spans")
        .collect()
    )
    assert [row.spans for row in results] == [[], [], [], [], [("email", 0, 200_003)]]


def test_context_patterns_discover_identifiers_transitively(table):
    texts = [f"Please reach me at user{n}@mail.example soon." for n in range(150)]
    texts += [f"You can reach me at handle_{n + 10} tonight." for n in range(25)]
    texts += [f"Account name: handle_{n + 10}" for n in range(26)]
    texts += [f"See part no. AB-{n}00 in stock." for n in range(30)] + [
        "See part no. 10.0.0.1 in stock."
    ]

    def discover_identifiers(**options):
        rows = find_personal_data(
            table(DOCS_SCHEMA, *enumerate(texts)), min_confidence=0.7, **options
        ).collect()
        return {
            row.text[start:end]
            for row in rows
            for kind, start, end in row.spans
            if kind == DISCOVERED_KIND
        }

    assert discover_identifiers(passes=1) == {f"handle_{n + 10}" for n in range(25)}
    assert discover_identifiers() == {f"handle_{n + 10}" for n in range(26)}


def test_custom_seeds_bootstrap_identifiers_without_builtin_regex(table):
    docs_df = table(DOCS_SCHEMA, *((n, f"badge number ZX{n:05}") for n in range(20)))
    result_df = find_personal_data(
        docs_df, table("value STRING", *((f"ZX{n:05}",) for n in range(19)), (None,))
    )
    assert [row.spans for row in result_df.collect()] == [
        [(DISCOVERED_KIND, 13, 20)]
    ] * 20


def test_any_token_can_match_high_confidence_pattern_or_be_a_seed(table):
    expected = {
        **{
            f"Reach me at user{n}@mail.example": "Reach me at <EMAIL>"
            for n in range(20)
        },
        **{f"Out of the user{n}@mail.example": "Out of the <EMAIL>" for n in range(20)},
        **{
            text: text
            for text in (
                f"Out of the {word}" for word in "blue way box woods loop".split()
            )
        },
        "Reach me at john_doe": "Reach me at <IDENTIFIER>",
        "é and reach me at john_doe now. "
        * 2000: "é and reach me at <IDENTIFIER> now. "
        * 2000,
        "Reach me at home": "Reach me at <IDENTIFIER>",
        "😀 john_doe and janedoe went home.": "😀 <IDENTIFIER> and <IDENTIFIER> went home.",
    }
    annotated_df = find_personal_data(
        table(DOCS_SCHEMA, *enumerate(expected)), table("value STRING", ("janedoe",))
    )
    assert [
        row.text for row in redact(annotated_df).orderBy("doc_id").collect()
    ] == list(expected.values())


def test_bootstrap_iterates_until_convergence(table):
    texts = [
        f"badge {name} ZX{n:05}"
        for start, name in enumerate("abcd")
        for n in range(start, start + 2)
    ]
    seeds_df = table("value STRING", ("ZX00000",))
    result_df = find_personal_data(
        table(DOCS_SCHEMA, *enumerate(texts)), seeds_df, min_confidence=0.05, doubt=0
    )
    assert [row.spans for row in result_df.collect()] == [
        [(DISCOVERED_KIND, 8, 15)]
    ] * 8


def test_generic_pattern_is_rejected_without_materializing_its_matches(table):
    texts = [f"out of the user{n}@mail.example" for n in range(10)]
    texts += [f"out of the {'x' * (n // 40)}o{'y' * (n % 40)}" for n in range(1600)]
    graph = pii._MentionGraph(table(DOCS_SCHEMA, *enumerate(texts)))
    assert pii._bootstrap_identifiers(graph, None, 0.8, 2.0, None).isEmpty()
    assert graph.mentions.count() < 100


def test_candidate_filter_stays_selective_with_many_search_keys(table):
    docs_df = table(DOCS_SCHEMA, (1, "plain words " * 500 + "Badge 7 holder"))
    search_keys_df = table(
        "lead STRING",
        ("badge 0 \t",),
        *((f"name {'x' * n} \t",) for n in range(1, 1000)),
    )
    assert [
        (row.value, row.end)
        for row in pii._candidates(docs_df, search_keys_df).collect()
    ] == [("holder", 6014)]


def test_candidate_prefilter_has_no_false_negatives(table):
    rng = random.Random(0)
    fragments = [
        *"   ,.:(-_\n\t😀",
        "ab",
        "Cd",
        "é",
        "İ",
        "ΟΣ",
        "猫",
        "7",
        "42",
        "x" * 40,
        " " * 30,
        "=" * 30,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(60)]
    tokens = [
        (
            n,
            "token",
            match[0],
            match.end(),
            text[: match.start()][-64:],
            text[match.end() :][:64],
        )
        for n, text in enumerate(texts)
        for match in re.finditer(r"[^\W_](?:(?:_+|[./-])?[^\W_])*", text)
    ]
    matches_df = table(
        "key INT, kind STRING, value STRING, end INT, before STRING, after STRING",
        *tokens,
    )
    tokens = pii._with_context_patterns(matches_df).collect()
    all_search_keys = sorted(
        {
            search_key
            for token in tokens
            for search_key in (token.value, *token.patterns)
        }
    )
    for search_keys in (set(rng.sample(all_search_keys, size)) for size in (20, 300)):
        actual = pii._find_matching_tokens(
            table(DOCS_SCHEMA, *enumerate([*texts, None])),
            table("lead STRING", *zip(search_keys)),
        ).collect()
        expected = [
            token for token in tokens if search_keys & {token.value, *token.patterns}
        ]
        assert {str(token[1:]) for token in actual} == {
            str(token[1:]) for token in expected
        }


def test_redaction_merges_overlapping_spans_and_preserves_other_text(table):
    expected = {
        "\ufeff😀 a@b.example\ufeff and 10.0.0.1": "\ufeff😀 <EMAIL>\ufeff and <IP>",
        "+1 555.010.0.12 x@10.0.0.1.example!": "<PHONE> <EMAIL>!",
        "é x@y.example" * 20_000: "é <EMAIL>" * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    results = (
        redact(find_personal_data(table(DOCS_SCHEMA, *enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in results] == list(expected.values())


def test_empty_table(table):
    assert redact(find_personal_data(table(DOCS_SCHEMA))).collect() == []


def test_query_matches_reference_regexes(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data(spark, get_sample_dir()).collect()
    }
    for document in read_table_rows(get_sample_dir(), "documents"):
        spans, row = brute_force_pii_spans(document["text"]), rows_by_id.pop(
            document["doc_id"]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
    assert not rows_by_id
