"""Test license detection on small synthetic source trees."""

import math
import re
from collections import Counter

import pytest

from filedrop.llm.license_texts import PROPRIETARY, TEMPLATES, LICENSE_TEXTS
from filedrop.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import to_tuples

FILES_SCHEMA = "repo STRING, path STRING, text STRING"


def make_license_header(text, comment_prefix):
    return "".join(
        f"{comment_prefix} {line.strip()}\n"
        for line in f"Copyright 2024 Example Ltd.\n{text}".splitlines()
    )


def terms(text):
    words = re.findall(
        r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+", text.lower().replace("licenc", "licens")
    )
    return Counter([*words, *map(" ".join, zip(words, words[1:]))])


def best_cosine(text):
    doc_freqs = Counter(term for _, template in TEMPLATES for term in terms(template))

    def to_unit_vector(counts):
        weights = {
            t: (1 + math.log(n)) * math.log1p(len(TEMPLATES) / max(doc_freqs[t], 1))
            for t, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text_vector = to_unit_vector(terms(text))
    return max(
        sum(
            text_vector.get(t, 0) * w
            for t, w in to_unit_vector(terms(template)).items()
        )
        for _, template in TEMPLATES
    )


def test_detects_license_notices_anywhere_in_file(table):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
        "Licenced under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        "All rights reserved.": PROPRIETARY,
        "He lost his driving license in May.": None,
    }
    cases = [
        (f"Some prose.\n{line}\nMore prose.", name) for line, name in notices.items()
    ]
    cases += [
        (f"{make_license_header(text, '//')}int main() {{}}", name)
        for name, text in LICENSE_TEXTS.items()
        if name != PROPRIETARY
    ]
    cases += [
        (
            "# filler\nx = 1\n" * 100_000
            + make_license_header(LICENSE_TEXTS["ISC"], "#"),
            "ISC",
        )
    ]
    cases += [
        (
            f"All rights reserved.\n\n{make_license_header(LICENSE_TEXTS['BSD-2-Clause'], ' *')}",
            "BSD-2-Clause",
        )
    ]
    cases += [(text, None) for text in EDGE_CASE_TEXTS]
    files_df = table(
        FILES_SCHEMA, *(("r", f"{i:03}", text) for i, (text, _) in enumerate(cases))
    )
    results = scan_licenses(files_df).orderBy("path").collect()
    assert [row.license for row in results] == [name for _, name in cases]
    assert [row.similarity for row in results[:5]] == pytest.approx(
        list(map(best_cosine, notices))[:5], abs=1e-6
    )


def test_detects_all_headers_similar_to_a_template(table):
    headers = [" ".join(text.split()) for _, text in TEMPLATES]
    headers += [
        "Attribution-NonCommercial 4.0",
        " ".join(LICENSE_TEXTS["Unlicense"].split()[11:]),
        "Walk by the commons.",
    ]
    rows = [("r", f"{i:03}", f"# {header}\nx = 1") for i, header in enumerate(headers)]
    results = scan_licenses(table(FILES_SCHEMA, *rows)).orderBy("path").collect()
    assert [row.license for row in results] == [
        *(name for name, _ in TEMPLATES),
        "CC-BY-NC-4.0",
        "Unlicense",
        None,
    ]
    assert [row.similarity for row in results[:-1]] == pytest.approx(
        list(map(best_cosine, headers[:-1])), abs=1e-6
    )


def test_files_inherit_from_nearest_license_file(table):
    cases = [
        (
            "a",
            "LICENSE",
            f"MIT License\n\nCopyright (c) Example\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "LICENSE",
            False,
        ),
        ("a", "src/deep/er/x.py", "code", "MIT", "LICENSE", True),
        ("a", "src/deep/er/x.py", "code", "MIT", "LICENSE", True),
        ("a", "src/license.py", None, "MIT", "LICENSE", True),
        (
            "a",
            "vendor/COPYING.txt",
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "vendor/COPYING.txt",
            False,
        ),
        ("a", "./vendor//lib/y.c", "code", "GPL-2.0", "vendor/COPYING.txt", True),
        (
            "a",
            "vendor/own.c",
            make_license_header(LICENSE_TEXTS["MPL-2.0"], "//"),
            "MPL-2.0",
            "vendor/own.c",
            False,
        ),
        ("a", "vendored/z.c", "code", "MIT", "LICENSE", True),
        (
            "a",
            "secret/licence.md",
            "Ask us first.",
            UNRECOGNISED,
            "secret/licence.md",
            False,
        ),
        ("a", "secret/plan.txt", "prose", UNRECOGNISED, "secret/licence.md", True),
        ("a", None, "prose", None, None, None),
        ("b", "src/x.py", "code", None, None, None),
        (None, "LICENSE", LICENSE_TEXTS["ISC"], "ISC", "LICENSE", False),
        (None, "x", "", "ISC", "LICENSE", True),
    ]
    files_df = add_conflicting_columns(
        table(FILES_SCHEMA, *(case[:3] for case in cases))
    ).selectExpr("*", "1 AS license", "2 AS folder")
    result_df = scan_licenses(files_df).select(
        "repo", "path", "license", "license_path", "inherited", "folder", "row"
    )
    assert Counter(to_tuples(result_df)) == Counter(
        (*case[:2], *case[3:], 2, "extra") for case in cases
    )


def test_empty_table(table):
    assert scan_licenses(table(FILES_SCHEMA)).collect() == []
