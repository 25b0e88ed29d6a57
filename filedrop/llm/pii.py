"""Detect and redact PII using only built-in Spark functions.

Identifiers with a known format are matched by regex and validated. They then seed a bootstrapping
loop: the words around a match form *context patterns*, each pattern is scored by the distinct values
it matches, and high-confidence patterns propagate their confidence to the other values they match
(Agichtein and Gravano, 2000). For example, "reach me at" can be learned from email addresses and
then detect account names that no rule covers.
"""

from __future__ import annotations

from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filedrop.functions.sql import sql_text
from filedrop.llm.frames import (
    broadcast_if_small,
    columns_except,
    store,
    materialize_result,
)
from filedrop.operators.skew import skew_join


class PiiFormat(NamedTuple):
    """A regex, a character that every match must contain, and a SQL predicate that validates the matched ``value``."""

    pattern: str
    needs: str
    check: str


DISCOVERED_KIND = "identifier"

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM_SQL = f"""aggregate(
    transform(split(reverse({_DIGITS_SQL}), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, product) -> total + int(product DIV 10) + product % 10
)"""

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
    ),
    "ip": PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    "card": PiiFormat(
        r"[0-9](?:[ -]?[0-9])++",
        "",
        f"if(length({_DIGITS_SQL}) BETWEEN 16 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)",
    ),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", f"length({_DIGITS_SQL}) BETWEEN 8 AND 15"
    ),
    # Candidate identifiers, extracted up front: letters and digits with optional separators.
    DISCOVERED_KIND: PiiFormat(
        r"[A-Za-z0-9](?<![A-Za-z0-9].)(?<![A-Za-z0-9][_./-].)"
        r"(?:(?<=[0-9])|(?=(?:[_./-]?+[A-Za-z])*+[_./-]?+[0-9]))(?:[_./-]?+[A-Za-z0-9])*+",
        "",
        f"length(value) >= 6 AND length({_DIGITS_SQL}) >= 2",
    ),
}

# Tokens that a context pattern can match, and the subset that could be ordinary words or numbers.
_TOKEN_KIND = "token"
_TOKEN_PATTERN = r"[\p{L}\p{N}](?:(?:_++|[./-])?+[\p{L}\p{M}\p{N}])*+"
_NON_TOKEN_PATTERN = r"[^\p{L}\p{N}]"
_ORDINARY_TOKEN_PATTERN = r"^(?:[\p{L}\p{M}/-]++|[^_]{1,5})$"
_IS_VALIDATED_SQL = f"kind NOT IN ('{DISCOVERED_KIND}', '{_TOKEN_KIND}')"

# With up to this many values and patterns, only texts that contain one are tokenized. Otherwise all are.
_MAX_INLINE_CANDIDATES = 256

# Blocking keys are truncated to this many bits so they can be broadcast for any number of search terms.
_BLOCKING_KEY_BITS = 21
_WILDCARD_BLOCKING_KEY = -1

# New patterns are evaluated on a 1-in-N sample of the texts first, and on all texts only if they pass.
_TRIAL_PARTS = 64

_CONTEXT_CHARACTERS = 64
_KINDS_SQL = f"array({', '.join(map(sql_text, PII_FORMATS))})"
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
# Spans depend only on the text. The id is included just so that duplicate texts do not share a join key.
_ROW_KEY_SQL = (
    "struct(xxhash64(doc_id) AS id_hash, xxhash64(string(text)) AS text_hash)"
)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.8,
    doubt: float = 2.0,
    passes: int | None = None,
) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end)`` of the PII in each row's full ``text``.

    Offsets are zero-based code points, and the end is exclusive. Spans are sorted by kind in
    ``PII_FORMATS`` order, then by start; spans of different validated kinds may overlap. Within a kind,
    matches are leftmost and non-overlapping, and those that fail validation are dropped.

    The seed set is the validated matches plus the ``value`` column of ``seeds``. A pattern's confidence
    is the sum of its distinct values' confidences, divided by their count plus the smoothing term
    ``doubt``. If that is at least ``min_confidence``, its values inherit the confidence and all their
    occurrences are reported with the kind ``identifier``. This repeats until no new value is found,
    for at most ``passes`` iterations if given.

    Any token in a pattern's slot counts as one of its values. A token that could be an ordinary word or
    number, like "home" in "reach me at home", is reported only in such slots and contributes no
    confidence, unless it is a seed. This covers alphabetic words, and tokens under six characters
    without an underscore.

    A null text has no spans. Duplicate rows get the same spans and add no evidence, ``doc_id`` may be
    null or non-unique, and an existing ``spans`` column is replaced.
    """

    def build_spans() -> DataFrame:
        graph = _MentionGraph(docs)
        discovered_df = _bootstrap_identifiers(
            graph, seeds, min_confidence, doubt, passes
        )
        mentions_df = (
            graph.mentions.where(_IS_VALIDATED_SQL)
            .select(discovered_df.columns)
            .union(discovered_df)
        )
        sorted_spans = f"sort_array(collect_list(struct(array_position({_KINDS_SQL}, kind), struct(kind, start, end) AS span)))"
        return mentions_df.groupBy("key").agg(F.expr(f"{sorted_spans}.span AS spans"))

    spans_df = broadcast_if_small(materialize_result(docs.sparkSession, build_spans))
    keyed_df = docs.select(
        F.struct(*columns_except(docs, "spans")).alias("row"),
        F.expr(_ROW_KEY_SQL).alias("key"),
    )
    return keyed_df.join(spans_df, "key", "left").selectExpr(
        "row.*", f"coalesce(spans, CAST(array() AS {_SPANS_TYPE})) AS spans"
    )


def redact(annotated_df: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``, and drop ``spans``.

    Overlapping spans are merged and take the kind of the first. Texts without spans are unchanged.
    """

    def substring_sql(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so slicing needs no scan. Prepend a BOM so decoding does not strip one from the text.
        return f"decode(concat(X'0000FEFF', substring(it.points, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    sorted_spans = "sort_array(transform(spans, s -> struct(s.start, -s.end AS longest, s.end, s.kind)))"
    prev_max_end = "zeroifnull(get(it.reached, i - 1))"
    segments = f"""transform(ordered, (s, i) ->
        if(s.start < {prev_max_end}, '', concat({substring_sql(prev_max_end, "s.start")}, '<', upper(s.kind), '>')))"""
    suffix = substring_sql("array_max(it.reached)", "int(length(it.points) / 4)")
    running_max_end = _prefix_scan_sql("ordered.end", "greatest({}, {})")
    inputs = f"struct(encode(string(text), 'UTF-32') AS points, {running_max_end} AS reached)"
    redacted = _let_sql(
        "ordered",
        sorted_spans,
        _let_sql("it", inputs, f"concat(array_join({segments}, ''), {suffix})"),
    )
    return annotated_df.withColumn(
        "text", F.expr(f"if(size(spans) > 0, {redacted}, text)")
    ).drop("spans")


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated once even inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_scan_sql(array_sql: str, combine_template: str) -> str:
    """Return SQL for an array's running sum or maximum. Doubling the stride takes O(n log n) steps, not O(n^2)."""
    step = combine_template.format(
        "number", "zeroifnull(get(so_far, place - shiftleft(1, level)))"
    )
    return _let_sql(
        "numbers",
        array_sql,
        f"""aggregate(sequence(0, int(log2(size(numbers) + 1))), numbers,
            (so_far, level) -> transform(so_far, (number, place) -> {step}))""",
    )


def _matches_sql(kind: str, pii_format: PiiFormat) -> str:
    """Return SQL for an array of the format's matches in ``text``, each with its end offset and context."""
    pattern = sql_text(pii_format.pattern)
    split_text = f"struct(regexp_extract_all(text, {pattern}, 0) AS hits, split(text, {pattern}, -1) AS gaps)"
    end_offsets = _prefix_scan_sql(
        "transform(cut.hits, (hit, i) -> length(cut.gaps[i]) + length(hit))", "{} + {}"
    )
    matches = f"""transform({end_offsets}, (stop, i) -> struct(
        '{kind}' AS kind, cut.hits[i] AS value, stop AS end,
        right(cut.gaps[i], {_CONTEXT_CHARACTERS}) AS before, left(cut.gaps[i + 1], {_CONTEXT_CHARACTERS}) AS after))"""
    return f"if(contains(text, {sql_text(pii_format.needs)}), {_let_sql('cut', split_text, matches)}, array())"


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract validated matches and the candidate identifiers that do not overlap them, with context patterns."""
    texts_df = docs.where("string(text) RLIKE '[0-9@]'").selectExpr(
        f"{_ROW_KEY_SQL} AS key", "string(text) AS text"
    )
    matches_df = texts_df.selectExpr(
        "key",
        f"inline(concat({', '.join(_matches_sql(*entry) for entry in PII_FORMATS.items())}))",
    )
    checks = " ".join(
        f"WHEN '{kind}' THEN {pii_format.check}"
        for kind, pii_format in PII_FORMATS.items()
    )
    return _drop_overlapping_mentions(
        _with_context_patterns(matches_df.where(f"CASE kind {checks} END")),
        DISCOVERED_KIND,
    )


def _normalize_text_sql(text: str) -> str:
    return f"regexp_replace(translate(lower({text}), '123456789', '000000000'), {sql_text(r'\s+')}, ' ')"


def _with_context_patterns(matches_df: DataFrame) -> DataFrame:
    def context_sql(column: str, regex: str) -> str:
        return f"regexp_extract({_normalize_text_sql(column)}, {sql_text(regex)}, 0)"

    patterns = f"""filter(
        array(
            concat({context_sql("before", r"(?<![^ ])[^ ]++ [^ ]++ ?$")}, '\t'),
            concat({context_sql("before", r"(?<![^ ])[^ ]++ ?$")}, '\t', {context_sql("after", r"^ ?[^ ]++")})
        ),
        pattern -> pattern RLIKE {sql_text(r"\p{L}")})"""
    return matches_df.selectExpr(
        "key",
        "kind",
        "value",
        "end - length(value) AS start",
        "end",
        f"{patterns} AS patterns",
    )


def _drop_overlapping_mentions(mentions_df: DataFrame, kind: str) -> DataFrame:
    """Deduplicate mentions and drop those of the given ``kind`` that overlap a mention of another kind."""
    is_other_kind = F.col("kind") != kind
    doc_window = Window.partitionBy("key")
    prev_max_end = F.max(F.when(is_other_kind, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(is_other_kind, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = ~is_other_kind & (
        (prev_max_end > F.col("start")) | (next_start < F.col("end"))
    )
    return (
        mentions_df.distinct()
        .withColumn("overlaps", overlaps)
        .where("`overlaps` IS NOT TRUE")
        .drop("overlaps")
    )


def _may_contain_sql(terms_df: DataFrame, text: str) -> str:
    """Return a SQL prefilter for texts that contain any of these values or patterns. It allows false positives."""
    if (
        len(term_rows := terms_df.take(_MAX_INLINE_CANDIDATES + 1))
        > _MAX_INLINE_CANDIDATES
    ):
        return "true"
    # Normalize final sigma: lowercasing it depends on what follows, which differs between a context and the full text.
    patterns = (
        row.lead.replace("ς", "σ").split("\t") for row in term_rows if "\t" in row.lead
    )
    predicates = [
        " AND ".join(f"contains(plain, {sql_text(side)})" for side in sides)
        for sides in patterns
    ]
    predicates += [
        f"contains({text}, {sql_text(row.lead)})"
        for row in term_rows
        if "\t" not in row.lead
    ]
    return _let_sql(
        "plain",
        f"replace({_normalize_text_sql(text)}, 'ς', 'σ')",
        " OR ".join(predicates),
    )


def _normalized_tokens_sql(text: str) -> str:
    """Return SQL for an array of a text's tokens, normalized the same way as context patterns."""
    joined = f"nullif(array_join(regexp_extract_all({text}, {sql_text(_TOKEN_PATTERN)}, 0), ' '), '')"
    # Normalize final sigma: lowercasing it depends on what follows, which differs between a context and the full text.
    return (
        f"split(regexp_replace(replace(lower({joined}), 'ς', 'σ'), '[1-9]', '0'), ' ')"
    )


def _blocking_key_sql(position: str, *tokens: str) -> str:
    """Return SQL that hashes normalized tokens with their position relative to a slot. Null tokens are skipped."""
    return (
        f"xxhash64('{position}', {', '.join(tokens)}) & {(1 << _BLOCKING_KEY_BITS) - 1}"
    )


def _build_blocking_keys(terms_df: DataFrame) -> DataFrame:
    """Return a blocking key (``clue``) per search term, shared by every token with that value or pattern."""
    sides_df = terms_df.selectExpr(
        "contains(lead, '\t') AS is_pattern",
        f"""reverse({_normalized_tokens_sql("substring_index(lead, '\t', 1)")}) AS earlier""",
        f"""{_normalized_tokens_sql("substring_index(lead, '\t', -1)")} AS later""",
    )
    blocking_key = f"""CASE
        WHEN NOT is_pattern THEN {_blocking_key_sql("inside", "get(later, 0)")}
        WHEN later IS NULL THEN {_blocking_key_sql("before", "get(earlier, 1)", "get(earlier, 0)")}
        ELSE {_blocking_key_sql("around", "get(earlier, 0)", "get(later, 0)")} END"""
    return sides_df.selectExpr(
        f"explode(array({blocking_key}, {_WILDCARD_BLOCKING_KEY})) AS clue"
    ).distinct()


def _candidates(docs: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return the tokens that share a blocking key with a search term, each with its end offset and context.

    A blocking key is a single hash of adjacent tokens, which is far cheaper than building a pattern string.
    A *unit* is a token plus its preceding separator, so a context fits within ``chunk_size`` units.
    """
    context_chars = _CONTEXT_CHARACTERS
    chunk_size = _CONTEXT_CHARACTERS // 2

    def concat_units_sql(start: str, n_units: str | int) -> str:
        return f"array_join(slice(units, {start} + 1, {n_units}), '')"

    texts_df = docs.where(_may_contain_sql(terms_df, "string(text)")).selectExpr(
        f"{_ROW_KEY_SQL} AS key",
        f"regexp_extract_all(string(text), {sql_text(f'{_NON_TOKEN_PATTERN}*+{_TOKEN_PATTERN}|{_NON_TOKEN_PATTERN}++')}, 0) AS units",
        f"{_normalized_tokens_sql('string(text)')} AS folded",
    )
    chunk_lengths = f"transform(sequence(0, size(units), {chunk_size}), first -> length({concat_units_sql('first', chunk_size)}))"
    texts_df = texts_df.selectExpr(
        "*", f"{_prefix_scan_sql(chunk_lengths, '{} + {}')} AS run_ends"
    )
    tokens_df = texts_df.selectExpr("*", "posexplode_outer(folded) AS (i, token)")
    second_prev_token, prev_token, next_token = (
        f"get(folded, i + {offset})" for offset in (-2, -1, 1)
    )
    blocking_keys = [
        _blocking_key_sql("inside", "token"),
        _blocking_key_sql("before", second_prev_token, prev_token),
        _blocking_key_sql("before", prev_token),
        _blocking_key_sql("around", prev_token, next_token),
        _blocking_key_sql("around", next_token),
    ]
    # A pattern may contain only part of an adjacent token that extends beyond the context window.
    preceding_length = " + ".join(
        f"length(coalesce(get(units, i - {offset}), ''))" for offset in range(3)
    )
    is_truncated = f"{preceding_length} > {context_chars} OR length(get(units, i + 1)) > {context_chars}"
    token_keys = f"if({is_truncated}, array({_WILDCARD_BLOCKING_KEY}), array({', '.join(blocking_keys)}))"
    keyed_df = tokens_df.selectExpr("*", f"explode_outer({token_keys}) AS clue")
    candidates_df = keyed_df.join(
        F.broadcast(_build_blocking_keys(terms_df)), "clue", "semi"
    ).where("i IS NOT NULL")
    chunk_prefix = concat_units_sql(f"i - i % {chunk_size}", f"i % {chunk_size} + 1")
    candidates_df = candidates_df.selectExpr(
        "key",
        f"regexp_extract(units[i], {sql_text(_TOKEN_PATTERN)}, 0) AS value",
        f"zeroifnull(get(run_ends, int(i DIV {chunk_size}) - 1)) + length({chunk_prefix}) AS end",
        f"{concat_units_sql(f'greatest(i - {chunk_size}, 0)', f'least(i, {chunk_size}) + 1')} AS so_far",
        f"left({concat_units_sql('i + 1', chunk_size)}, {context_chars}) AS after",
    )
    left_context = f"right(left(so_far, length(so_far) - length(value)), {context_chars}) AS before"
    return candidates_df.selectExpr(
        "key", f"'{_TOKEN_KIND}' AS kind", "value", "end", left_context, "after"
    )


def _find_matching_tokens(docs: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return every token whose value or context pattern is a search term (``lead``) in the materialized ``terms_df``."""
    tokens_df = _with_context_patterns(_candidates(docs, terms_df))
    exploded_df = tokens_df.selectExpr(
        "*", "explode_outer(array_append(patterns, value)) AS lead"
    )
    return skew_join(exploded_df, broadcast_if_small(terms_df), ["lead"], "semi").drop(
        "lead"
    )


class _MentionGraph:
    """Mentions and the bipartite ``edges`` between their values and patterns. Other tokens are added on demand."""

    def __init__(self, docs: DataFrame):
        self._docs, self._followed = docs, None
        self._keep(_extract_mentions(docs))

    def _keep(self, mentions_df: DataFrame) -> None:
        self.mentions = store(mentions_df)
        self.edges = store(
            self.mentions.selectExpr("value", "explode(patterns) AS pattern").distinct()
        )

    def _add_tokens(self, docs: DataFrame, terms_df: DataFrame) -> DataFrame | None:
        """Add the tokens in ``docs`` that match unvisited search terms. Return those terms, or None if there are none."""
        terms_df = terms_df.toDF("lead").distinct()
        terms_df = store(
            terms_df
            if self._followed is None
            else terms_df.join(self._followed, "lead", "anti")
        )
        if terms_df.isEmpty():
            return None
        self._keep(
            _drop_overlapping_mentions(
                self.mentions.unionByName(_find_matching_tokens(docs, terms_df)),
                _TOKEN_KIND,
            )
        )
        return terms_df

    def try_out(self, patterns_df: DataFrame) -> bool:
        """Add matching tokens from a sample of the documents, and return whether any pattern was new.

        This rejects a generic pattern like "of the" without extracting all of its many matches.
        """
        sample_df = self._docs.where(
            f"pmod(xxhash64({_ROW_KEY_SQL}), {_TRIAL_PARTS}) = 0"
        )
        return self._add_tokens(sample_df, patterns_df) is not None

    def follow(self, terms_df: DataFrame) -> bool:
        """Add all tokens that match these values or patterns, and return whether any term was new."""
        if (terms_df := self._add_tokens(self._docs, terms_df)) is None:
            return False
        self._followed = (
            terms_df if self._followed is None else self._followed.union(terms_df)
        )
        return True

    def reliable(
        self, known_df: DataFrame, min_confidence: float, doubt: float
    ) -> DataFrame:
        # Sum as decimals so that the result for a pattern at the threshold does not depend on row order.
        support = F.sum(F.col("confidence").cast("DECIMAL(12, 9)")).cast("double")
        scored = skew_join(self.edges, known_df, ["value"], "left").groupBy("pattern")
        scored = scored.agg((support / (F.count("*") + doubt)).alias("confidence"))
        return store(scored.where(F.col("confidence") >= min_confidence))


def _bootstrap_identifiers(
    graph: _MentionGraph,
    seeds: DataFrame | None,
    min_confidence: float,
    doubt: float,
    passes: int | None,
) -> DataFrame:
    """Alternately score patterns and values, then return the mentions of the discovered identifiers."""
    seed_values_df = graph.mentions.where(_IS_VALIDATED_SQL).select("value")
    if seeds is not None:
        graph.follow(user_seeds_df := seeds.selectExpr("string(value)").dropna())
        seed_values_df = seed_values_df.union(user_seeds_df)
    known_df = store(seed_values_df.distinct().withColumn("confidence", F.lit(1.0)))
    n_known = known_df.count()
    reliable_df = graph.edges.limit(0)
    for _ in islice(count(), passes):
        # Tokens not yet in the graph are unknown values, so adding them can only lower a pattern's confidence.
        reliable_df = graph.reliable(known_df, min_confidence, doubt)
        for add_tokens in (graph.try_out, graph.follow):
            if not add_tokens(reliable_df.select("pattern")):
                break
            reliable_df = graph.reliable(known_df, min_confidence, doubt)
        reliable_df = broadcast_if_small(reliable_df)
        inferred_df = skew_join(
            graph.edges.where(~F.col("value").rlike(_ORDINARY_TOKEN_PATTERN)),
            reliable_df,
            ["pattern"],
        )
        known_df = known_df.union(inferred_df.select("value", "confidence"))
        known_df = store(
            known_df.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
        prev_n_known, n_known = n_known, known_df.count()
        if n_known == prev_n_known:
            break
        graph.follow(
            skew_join(
                graph.mentions.where(f"kind = '{_TOKEN_KIND}'").select("value"),
                known_df,
                ["value"],
                "semi",
            )
        )
    unvalidated_df = graph.mentions.where(f"NOT {_IS_VALIDATED_SQL}")
    value_matches_df = skew_join(
        unvalidated_df, broadcast_if_small(known_df.select("value")), ["value"], "semi"
    )
    pattern_matches_df = skew_join(
        unvalidated_df.withColumn("pattern", F.explode("patterns")),
        reliable_df,
        ["pattern"],
        "semi",
    )
    matches_df = value_matches_df.unionByName(pattern_matches_df.drop("pattern"))
    return matches_df.selectExpr(
        "key", f"'{DISCOVERED_KIND}' AS kind", "start", "end"
    ).distinct()
