"""Validate JSON values against per-row JSON Schemas in a single SQL expression."""

from __future__ import annotations

_OBJECT = "MAP<STRING, VARIANT>"
_ARRAY = "ARRAY<VARIANT>"


def violations_sql(value: str, schema: str, max_depth: int) -> str:
    """Return SQL that validates a VARIANT against a VARIANT schema, giving an array of ``keyword:path`` violations.

    Supports ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``minItems``, ``maxItems``,
    ``required``, ``properties``, ``additionalProperties`` and ``items``; other keywords are ignored. Values the
    schema describes more than ``max_depth`` levels down are reported as ``too_deep`` rather than silently accepted.
    """
    return _node_violations_sql(
        f"array(named_struct('path', '$', 'value', {value}, 'schema', {schema}))",
        max_depth,
    )


def _node_violations_sql(nodes: str, depth: int) -> str:
    """Return SQL for the violations in an array of ``(path, value, schema)`` nodes and their descendants."""
    raw_node, node = f"raw{depth}", f"node{depth}"

    def keyword_sql(keyword: str, sql_type: str) -> str:
        return f"try_variant_get({node}.schema, '$.{keyword}', '{sql_type}')"

    number = f"try_cast({node}.value AS DOUBLE)"
    text = f"try_cast({node}.value AS STRING)"
    fields = f"try_cast({node}.value AS {_OBJECT})"
    items = f"try_cast({node}.value AS {_ARRAY})"
    allowed_types = f"coalesce({keyword_sql('type', 'ARRAY<STRING>')}, split({keyword_sql('type', 'STRING')}, ' '))"
    actual_types = f"array({node}.type, if({node}.type = 'number' AND {number} % 1 = 0, 'integer', ''))"
    violation_conditions = {
        "unexpected": f"to_json({node}.schema) = 'false'",
        "type": f"NOT arrays_overlap({allowed_types}, {actual_types})",
        "enum": f"NOT exists({keyword_sql('enum', _ARRAY)}, choice -> to_json(choice) = to_json({node}.value))",
        "minimum": f"{node}.type = 'number' AND {number} < {keyword_sql('minimum', 'DOUBLE')}",
        "maximum": f"{node}.type = 'number' AND {number} > {keyword_sql('maximum', 'DOUBLE')}",
        "minLength": f"{node}.type = 'string' AND length({text}) < {keyword_sql('minLength', 'BIGINT')}",
        "maxLength": f"{node}.type = 'string' AND length({text}) > {keyword_sql('maxLength', 'BIGINT')}",
        "minItems": f"array_size({items}) < {keyword_sql('minItems', 'BIGINT')}",
        "maxItems": f"array_size({items}) > {keyword_sql('maxItems', 'BIGINT')}",
    }
    node_violations = ", ".join(
        f"if({condition}, concat('{keyword}:', {node}.path), NULL)"
        for keyword, condition in violation_conditions.items()
    )
    required_violations = f"""transform(
        filter({keyword_sql("required", "ARRAY<STRING>")}, wanted -> NOT map_contains_key({fields}, wanted)),
        wanted -> concat('required:', {node}.path, '.', wanted))"""
    field_schema = f"coalesce({keyword_sql('properties', _OBJECT)}[field.key], {keyword_sql('additionalProperties', 'VARIANT')})"
    children = f"""filter(
        coalesce(
            transform(map_entries({fields}), field -> named_struct(
                'path', concat({node}.path, '.', field.key), 'value', field.value, 'schema', {field_schema})),
            transform({items}, (item, i) -> named_struct(
                'path', concat({node}.path, '[', i, ']'), 'value', item, 'schema', {keyword_sql("items", "VARIANT")}))),
        child -> child.schema IS NOT NULL)"""
    depth_violations = (
        f"transform({children}, child -> concat('too_deep:', child.path))"
    )
    child_violations = (
        _node_violations_sql(children, depth - 1) if depth else depth_violations
    )
    typed_node = f"struct({raw_node}.path path, {raw_node}.value value, {raw_node}.schema schema, {_json_type_sql(f'{raw_node}.value')} type)"
    all_violations = f"concat(array_compact(array({node_violations})), coalesce({required_violations}, array()), coalesce({child_violations}, array()))"
    return f"flatten(transform(transform({nodes}, {raw_node} -> {typed_node}), {node} -> {all_violations}))"


def _json_type_sql(value: str) -> str:
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
