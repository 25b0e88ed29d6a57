"""Quote identifiers and string literals for interpolation into SQL."""


def sql_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
