"""Order, validate and canonicalise chat logs with tool calls, using only built-in Spark functions.

Logs list calls in issue order and results in completion order, and a model should learn neither.
In the output, each call follows the calls it depends on, and results follow the message that
requested them, in call order. No step collects a whole conversation into one row or task, so
conversations can be of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filedrop.functions.sql import sql_text
from filedrop.llm.frames import broadcast_if_small, store, materialize_result
from filedrop.llm.json_schema import violations_sql
from filedrop.operators import running
from filedrop.operators.skew import skew_join

TOOL_CALLS_SCHEMA = "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>"

# Matches an argument in canonical JSON that references the result of another call.
_JSON_REF_PATTERN = r'\{"\$ref":"(?:[^"\\]|\\.)*+"\}'


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, schema_depth: int = 4
) -> DataFrame:
    """Return one row per distinct message: ``conv_id``, 0-based ``position``, ``turn``, ``role``, ``json`` and ``problems``.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are ``tool_calls``, an array of
    ``(id, name, arguments)``, and ``tool_call_id``, which marks a message as the result of that call. An argument
    ``{"$ref": id}`` references another call's result. ``tools`` maps each ``name`` to a JSON Schema in
    ``parameters``. If a name has several schemas the maximum is used, and a null schema accepts any arguments.

    ``json`` has sorted keys, no whitespace and no null fields. Invalid messages are kept and flagged in ``problems``:
    ``call_without_id``, ``duplicate_call``, ``unanswered_call``, ``unknown_tool``, ``malformed_schema``,
    ``malformed_arguments``, ``cyclic_reference``, ``unresolved_reference`` (no matching call in this or an earlier
    message), ``orphan_result`` (left at its original turn), ``duplicate_result``, ``missing_role``, and
    ``keyword:path`` for schema violations in the arguments, checked to ``schema_depth`` levels.

    Duplicate rows are removed. Rows with a null ``conv_id`` form one conversation, null turns sort last,
    and ties on ``turn`` are broken by content hash. Other columns are ignored.
    """
    messages = _with_message_keys(messages)

    def order_and_validate() -> DataFrame:
        metadata = store(messages.drop("text").distinct())
        calls = store(_sort_calls_topologically(metadata))
        results = metadata.where("tool_call_id IS NOT NULL").selectExpr(
            "*", f"{_call_key_sql('tool_call_id')} AS link"
        )
        links = store(_match_calls_to_results(calls, results)).hint("shuffle_hash")
        validated_results = skew_join(results, links, ["link"]).selectExpr(
            "message",
            "called AS answers",
            "array(if(called IS NULL, 'orphan_result', NULL), if(at > answered, 'duplicate_result', NULL)) AS faults",
        )
        validated_calls = _checked(calls, links, tools, schema_depth)
        joined = (
            metadata.drop("tool_calls")
            .join(validated_calls, "message", "left")
            .join(validated_results, "message", "left")
        )
        sort_key_sql = "coalesce(answers, named_struct('at', at, 'step', -1)) AS place"
        raw_problems_sql = "concat(array(if(role IS NULL, 'missing_role', NULL)), nvl(faults, array()), nvl(problems, array()))"
        problems_sql = (
            f"sort_array(array_distinct(array_compact({raw_problems_sql}))) AS problems"
        )
        with_sort_key = joined.selectExpr(
            "message", "conv_id", "at", "calls", sort_key_sql, problems_sql
        )
        return _with_position(store(with_sort_key)).select(
            "message", "calls", "problems", "position"
        )

    ordered = materialize_result(messages.sparkSession, order_and_validate)
    texts = messages.drop("tool_calls", "at").dropDuplicates(["message"])
    serialized = texts.selectExpr(
        "*", "to_json(struct(text AS content, role, tool_call_id)) AS plain"
    )
    # The calls are already serialised and their key sorts last, so they can simply be appended.
    fields_sql = "nullif(substr(plain, 2, length(plain) - 2), ''), concat('\"tool_calls\":[', array_join(calls, ','), ']')"
    json_sql = f"concat('{{', concat_ws(',', {fields_sql}), '}}') AS json"
    output = serialized.join(ordered, "message")
    return output.selectExpr(
        "conv_id", "position - 1 AS position", "turn", "role", json_sql, "problems"
    )


def _with_position(messages: DataFrame) -> DataFrame:
    """Number each conversation's messages from 1, using a distributed sort only for those too long for one task."""
    messages = messages.withColumn("chat", F.xxhash64("conv_id"))
    order_cols = ["place", "at"]
    long_chat_keys = broadcast_if_small(
        store(messages.groupBy("chat").count().where(f"count > {running.STRETCH_ROWS}"))
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order_cols))
        .cast("long")
    )
    short_chats = messages.join(long_chat_keys, "chat", "anti").withColumn(
        "position", row_number
    )
    if long_chat_keys.isEmpty():
        return short_chats
    long_chats = messages.join(long_chat_keys, "chat", "semi")
    return short_chats.unionByName(
        running.with_running_aggregates(
            long_chats, ["conv_id"], order_cols, position=(F.sum, F.lit(1))
        )
    )


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Select the supported columns, and add their digest as ``message`` and a per-conversation sort key as ``at``."""
    input_cols = {name.lower() for name in messages.columns}
    calls_sql = (
        "transform(tool_calls, call -> struct(call.id, call.name, call.arguments))"
    )
    normalized = messages.selectExpr(
        "conv_id",
        "turn",
        "string(role) AS role",
        "string(text) AS text",
        f"CAST({calls_sql if 'tool_calls' in input_cols else 'NULL'} AS {TOOL_CALLS_SCHEMA}) AS tool_calls",
        f"string({'tool_call_id' if 'tool_call_id' in input_cols else 'NULL'}) AS tool_call_id",
    )
    keyed = normalized.selectExpr("*", "unhex(md5(to_json(struct(*)))) AS message")
    return keyed.selectExpr("*", "struct(turn IS NULL AS untimed, turn, message) AS at")


def _call_key_sql(call_id: str) -> str:
    """Return SQL for a call's join key. Call ids only need to be unique within a conversation."""
    return f"concat(to_json(struct(conv_id)), {call_id})"


def _sort_calls_topologically(messages: DataFrame) -> DataFrame:
    """Return one row per call, with ``step`` as its index in a topological order of its message's calls.

    Each iteration emits the calls with no pending dependencies, in log order. Calls that remain when
    an iteration makes no progress are part of a cycle or depend on one, and are placed last.
    """
    references_sql = f"""transform(
        regexp_extract_all(to_json(try_parse_json(call.arguments)), {sql_text(_JSON_REF_PATTERN)}, 0),
        found -> get_json_object(found, "$['$ref']"))"""
    nodes_sql = f"transform(tool_calls, (call, i) -> struct(i logged, call.id id, nvl({references_sql}, array()) needs))"
    is_ready_sql = "NOT arrays_overlap(node.needs, array_compact(state.waiting.id))"
    sort_sql = f"""aggregate(
        nodes,
        named_struct('done', slice(nodes, 1, 0), 'waiting', nodes, 'n_before', -1),
        (state, unused) -> if(size(state.waiting) IN (0, state.n_before), state, named_struct(
            'done', concat(state.done, filter(state.waiting, node -> {is_ready_sql})),
            'waiting', filter(state.waiting, node -> NOT ({is_ready_sql})),
            'n_before', size(state.waiting))))"""
    return (
        messages.where("size(tool_calls) > 0")
        .selectExpr("*", f"{nodes_sql} AS nodes")
        .selectExpr("*", f"{sort_sql} AS sorted")
        .selectExpr(
            "*", "posexplode(concat(sorted.done, sorted.waiting)) AS (step, node)"
        )
        .selectExpr(
            "*",
            "step >= size(sorted.done) AS cyclic",
            "tool_calls[node.logged] AS call",
        )
        .selectExpr(
            "message",
            "conv_id",
            "at",
            "step",
            "cyclic",
            "call.*",
            "node.needs",
            f"{_call_key_sql('call.id')} AS link",
        )
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """For each ``link``, return the sort keys of its first call (``called``) and first result (``answered``)."""
    call_positions = calls.where("link IS NOT NULL").selectExpr(
        "link", "struct(at, step) AS called"
    )
    combined = call_positions.unionByName(
        results.selectExpr("link", "at AS answered"), allowMissingColumns=True
    )
    return combined.groupBy("link").agg(
        F.min("called").alias("called"), F.min("answered").alias("answered")
    )


def _checked(
    calls: DataFrame, links: DataFrame, tools: DataFrame, schema_depth: int
) -> DataFrame:
    """Validate calls, returning the ordered, serialised ``calls`` and their ``problems`` per ``message`` with calls."""
    schemas = tools.groupBy(F.expr("string(name) AS name")).agg(
        F.expr("nvl(max(string(parameters)), '{}') AS schema")
    )
    enriched = skew_join(
        skew_join(calls, links, ["link"], "left"),
        broadcast_if_small(store(schemas)),
        ["name"],
        "left",
    )
    problem_conditions = {
        "call_without_id": "id IS NULL",
        "duplicate_call": "struct(at, step) > called",
        "unanswered_call": "answered IS NULL",
        "unknown_tool": "schema IS NULL",
        "malformed_schema": "schema IS NOT NULL AND rules IS NULL",
        "malformed_arguments": "parsed IS NULL",
        "cyclic_reference": "cyclic",
    }
    flags_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in problem_conditions.items()
    )
    # Arguments that are not valid JSON are kept as a string.
    call_json_sql = "to_json(named_struct('arguments', nvl(parsed, CAST(arguments AS VARIANT)), 'id', id, 'name', name))"
    validated = enriched.selectExpr(
        "*", "try_parse_json(arguments) AS parsed", "try_parse_json(schema) AS rules"
    ).selectExpr(
        "message",
        f"struct(step, {call_json_sql} AS json) AS call",
        f"concat(array({flags_sql}), if(parsed IS NULL, array(), {violations_sql('parsed', 'rules', schema_depth)})) problems",
    )
    dependencies = calls.selectExpr(
        "message",
        "at",
        f"explode(transform(needs, need -> {_call_key_sql('need')})) AS link",
    )
    unresolved = skew_join(dependencies, links, ["link"], "left").where(
        "(called.at <= at) IS NOT TRUE"
    )
    unresolved = unresolved.selectExpr(
        "message", "array('unresolved_reference') AS problems"
    )
    return (
        validated.unionByName(unresolved, allowMissingColumns=True)
        .groupBy("message")
        .agg(
            F.expr("sort_array(collect_list(call)).json AS calls"),
            F.expr("flatten(collect_list(problems)) AS problems"),
        )
    )
