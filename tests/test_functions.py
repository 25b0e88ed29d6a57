"""Tests for the path, record and error message column expressions."""

from datetime import datetime

from pyspark.sql import functions as F

from filedrop.functions.paths import clean_path, parent, path_with_ancestors
from filedrop.functions.records import FIELDS, with_record_fields
from filedrop.functions.text import normalize_and_lowercase
from filedrop.jobs.error_causes import normalize_error_message, extract_error_message
from tests.support import to_tuples

TIME_TEXT = "2025-03-09 02:30:00"
TIME = datetime(2025, 3, 9, 2, 30)


def evaluate_expression(table, expression, values) -> dict:
    return dict(
        to_tuples(table("value STRING", *zip(values)).select("value", expression))
    )


def parsed(table, file_format: str, sep: str, lines) -> dict:
    lines_df = table("line STRING", *zip(lines)).withColumns(
        {"format": F.lit(file_format), "sep": F.lit(sep)}
    )
    return {
        line: tuple(fields) if is_valid else None
        for line, is_valid, *fields in to_tuples(
            with_record_fields(lines_df).select("line", "is_good", *FIELDS)
        )
    }


def test_clean_path_validates_and_normalizes_paths(table):
    valid_paths = [
        "a",
        " ",
        "...",
        ".a/b.",
        "a\n",
        "a\\b",
        "é" * 127 + "a",
        "x" * 255 + "/" + "y" * 255,
    ]
    invalid_paths = [
        None,
        "",
        "/",
        "/a",
        "a//b",
        ".",
        "a/..",
        "a/./b",
        "a\0",
        "é" * 128,
        "a/" + "x" * 256,
    ]
    expected = {
        **dict(zip(valid_paths, valid_paths)),
        **dict.fromkeys(invalid_paths),
        "a/b///": "a/b",
        ".\n/": ".\n",
    }
    assert evaluate_expression(table, clean_path("value"), expected) == expected


def test_extracts_ancestor_and_parent_paths(table):
    assert evaluate_expression(table, path_with_ancestors("value"), ["a/b/c"]) == {
        "a/b/c": ["a", "a/b", "a/b/c"]
    }
    assert evaluate_expression(table, parent("value"), ["a/b/c", "a"]) == {
        "a/b/c": "a/b",
        "a": "",
    }


def test_normalize_and_lowercase_preserves_character_width(table):
    expected = {
        "A/B ": "a/b ",
        "E\u0301": "\u00e9",
        "ΟΔΟΣ": "οδος",
        "Ａｱ": "ａｱ",
        "İ": "i\u0307",
        None: None,
    }
    assert (
        evaluate_expression(table, normalize_and_lowercase("value"), expected)
        == expected
    )


def test_parses_and_validates_csv_records(table):
    expected = {
        f"m||||-007||{TIME_TEXT}": ("m", None, -7, TIME),
        f'" m"||"a||""b"""||""||"{TIME_TEXT}"': (" m", 'a||"b"', None, TIME),
        f'm||"{"x" * 200_000}"||1||{TIME_TEXT}': ("m", "x" * 200_000, 1, TIME),
        f'm||"{chr(34) * 200_000}"||1||{TIME_TEXT}': ("m", '"' * 100_000, 1, TIME),
        f'""||s||1||{TIME_TEXT}': None,
        f'm||a"b||1||{TIME_TEXT}': None,
        f'm||"a" ||1||{TIME_TEXT}': None,
        f"m||s||1||{TIME_TEXT}||": None,
        f"m||s||1234567890||{TIME_TEXT}": None,
        f"m||s||1||{TIME_TEXT}\r": None,
        "m||s||1||2025-02-29 00:00:00": None,
        "m||s||1||2025-01-01 23:59:60": None,
        "m||s||1||0000-01-01 00:00:00": None,
    }
    assert parsed(table, "csv", "||", expected) == expected


def test_parses_and_validates_json_records(table):
    def make_line(extra_fields: str) -> str:
        return f'{{"updated_at":"{TIME_TEXT}","member_code":"m"{extra_fields}}}'

    valid_records = {
        make_line(""): ("m", None, None, TIME),
        " "
        + make_line(',"segment":"\\u8868\\n","points":-0,"Points":"x"')
        + "\t": ("m", "表\n", 0, TIME),
        make_line(',"segment":"","points":null,"more":{"points":[1.5]}'): (
            "m",
            None,
            None,
            TIME,
        ),
    }
    invalid_fields = [
        ',"points":"1"',
        ',"points":""',
        ',"points":1.0',
        ',"points":1e2',
        ',"segment":5',
        ',"x":NaN',
        ",'x':1",
        ",",
    ]
    invalid_lines = [
        *map(make_line, invalid_fields),
        make_line("") * 2,
        make_line("") + "]",
        f"[{make_line('')}]",
        f"{make_line('')},{make_line('')}",
        "null",
        " ",
    ]
    expected = {**valid_records, **dict.fromkeys(invalid_lines)}
    assert parsed(table, "json", ",", expected) == expected


def test_error_normalization_masks_variable_tokens(table):
    # These error messages are synthetic.
    expected = {
        "Timed out after 1,200 ms\n  at a.b:12": "timed out after <n> ms",
        "I/O error on s3a://bucket/a.csv (id 5f3a9c0d)": "i/o error on <path> (id <n>)",
        "cannot open 'my file' or members_20250301.csv.gz": "cannot open <text> or <path>",
        'Traceback (most recent call last):\n  File "x.py", line 3\nEOFError: lost 10.0.0.7:22\n': "eoferror: lost <n>",
        " \n": "<no message>",
    }
    assert (
        evaluate_expression(
            table, normalize_error_message(extract_error_message("value")), expected
        )
        == expected
    )
