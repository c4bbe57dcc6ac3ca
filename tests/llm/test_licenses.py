"""Tests for licence scanning on small repositories with hand-computed expected results."""

import math
import re
import textwrap
from collections import Counter
from random import Random

import pytest

from hiremill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    build_default_templates,
)
from hiremill.llm.licenses import UNRECOGNISED, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.texts import documents, random_prose

NOTICES = {
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GNU Lesser General Public Licence version 2.1": "LGPL-2.1",
    "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License": "CC-BY-SA-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Copyright 2020 Some One. All rights reserved.": ALL_RIGHTS_RESERVED,
    "License: MIT\ncode\nAll rights reserved.\ncode\nLicense: ISC": "ISC AND MIT",
    textwrap.indent(
        f"Copyright 2024 Some One\n{LICENSE_TEXTS['Apache-2.0']}", "# "
    ): "Apache-2.0",
    textwrap.indent(LICENSE_TEXTS["BSD-2-Clause"], " * "): "BSD-2-Clause",
    "You need a fishing licence on this lake.": None,
    "The license": None,
}


def run_license_scan(spark, rows, templates=None):
    files = documents(spark, rows, "repo", "path")
    return scan_licenses(
        files, build_default_templates(spark) if templates is None else templates
    )


def test_detects_notices_in_long_text(spark):
    filler = random_prose(Random(14), 20_000)
    rows = [
        (i, f"{filler}\n{notice}\nend", "r", f"{i}.txt")
        for i, notice in enumerate(NOTICES)
    ]
    assert dict(
        run_license_scan(spark, rows).select("doc_id", "license").collect()
    ) == dict(enumerate(NOTICES.values()))


def test_detects_notices_without_license_keyword(spark):
    notices = {
        "Released under the GPLv3.": "GPL-3.0",
        "Available under the Creative Commons Attribution-ShareAlike 4.0": "CC-BY-SA-4.0",
        "Distributed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    rows = [
        (0, text, name, path)
        for text, name in notices.items()
        for path in ("a", "COPYING")
    ]
    actual = run_license_scan(spark, rows).collect()
    assert sum((row.license, row.basis) == (row.repo, "own") for row in actual) == len(
        rows
    )


def test_detects_wrapped_headers_without_comment_prefixes(spark):
    headers = build_default_templates(spark).filter("length(text) > 150").collect()
    body = random_prose(Random(15), 500)
    layouts = (
        "{header}",
        '"""\n{header}\n"""\n\n{body}',
        "{body}\n<!--\n{header}\n-->\n{body}",
    )
    rows = []
    for name, text in headers:
        clauses = "\n\n".join(
            textwrap.fill(part, 72) for part in re.split(r"(?<=\.)\s", text)
        )
        for header in textwrap.fill(text, 50), textwrap.fill(text, 72), clauses:
            rows += [
                (0, layout.format(header=header, body=body), name, "a")
                for layout in layouts
            ]
    actual = run_license_scan(spark, rows).collect()
    assert sum(row.license == row.repo for row in actual) == len(rows)


@pytest.mark.parametrize("least_cosine", [0.2, 0.5])
def test_custom_templates_match_all_lines_meeting_cosine_threshold(spark, least_cosine):
    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        weights = {
            term: (1 + math.log(count)) * math.log(5 / (doc_freq[term] + 1))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine(a, b):
        return round(
            sum(
                weight * vectorize(b).get(term, 0)
                for term, weight in vectorize(a).items()
            ),
            6,
        )

    template_texts = {
        "A": "use it as you like",
        "B": "do not use it",
        "C": "ask us first",
    }
    doc_freq = Counter(
        term for text in template_texts.values() for term in count_terms(text)
    )
    random, lines = Random(16), []
    for text in [*template_texts.values()] * 100:
        lines.append(f"{text[random.randrange(8) :]} " * random.randint(1, 3))
        lines[-1] += " ".join(random.choices("klmnopqr", k=random.randrange(25)))
    best_scores = [
        max(cosine(line, text) for text in template_texts.values()) for line in lines
    ]
    files = documents(
        spark, [(i, line, "r", "a") for i, line in enumerate(lines)], "repo", "path"
    )
    templates = spark.createDataFrame(
        list(template_texts.items()), "license STRING, text STRING"
    )
    actual = (
        scan_licenses(files, templates, least_cosine)
        .select("doc_id", "cosine")
        .dropna()
    )
    expected = {
        i: score for i, score in enumerate(best_scores) if score >= least_cosine
    }
    assert 0 < len(expected) < len(lines)
    assert dict(actual.collect()) == pytest.approx(expected, abs=2e-6)


def test_files_inherit_from_the_nearest_licensed_directory(spark, nothing_is_small):
    mit = f"MIT License\n\nCopyright (c) 2021 Some One\n\n{LICENSE_TEXTS['MIT']}"
    bsd = f"Copyright (c) 1999 Some One\nAll rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}"
    cases = [
        ((mit, "r", "LICENSE"), ("MIT", "own", None)),
        ((bsd, "r", "lib/COPYING.txt"), ("BSD-3-Clause", "own", None)),
        ((LICENSE_TEXTS["ISC"], "r", "lib/LICENSE-ISC"), ("ISC", "own", None)),
        (("Ask first.", "r", "lib/closed/Licence.md"), (UNRECOGNISED, "own", None)),
        (("code", "r", "library/license.py"), ("MIT", "inherited", "")),
        ((None, "r", "./lib//a/b/c.py"), ("BSD-3-Clause AND ISC", "inherited", "lib")),
        (("", "r", "lib/closed/d.py"), (UNRECOGNISED, "inherited", "lib/closed")),
        (("# License: GPL-3.0", "r", "e.py"), ("GPL-3.0", "own", None)),
        (("All rights reserved.", "r", "f.py"), ("MIT", "inherited", "")),
        (("code", "r", None), ("MIT", "inherited", "")),
        (("code", "other", "lib/g.py"), (None, None, None)),
        ((mit, None, "LICENSE"), ("MIT", "own", None)),
        (("code", None, "h.py"), (None, None, None)),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[4])]
    result = run_license_scan(spark, [(i, *file) for i, (file, _) in cases_with_ids])
    expected = [(i, *license_info) for i, (_, license_info) in cases_with_ids]
    assert_same_rows(
        result.select("doc_id", "license", "basis", "inherited_from"), expected
    )


def test_cosine_uses_tf_idf_and_ties_break_by_license_name(spark):
    template_rows = [("B", "license red"), ("A", "license red"), ("C", "license")]
    template_rows += [(None, "x"), ("D", None)]
    templates = spark.createDataFrame(template_rows, "license STRING, text STRING")
    actual = run_license_scan(
        spark, [(1, "License red red", "r", "a")], templates
    ).first()
    common_idf, rare_idf, unseen_idf = (
        math.log(5 / (doc_freq + 1)) for doc_freq in (3, 2, 0)
    )
    template = (common_idf, rare_idf, rare_idf, 0)
    notice = (common_idf, (1 + math.log(2)) * rare_idf, rare_idf, unseen_idf)
    dot_product = sum(a * b for a, b in zip(template, notice))
    cosine = dot_product / math.hypot(*template) / math.hypot(*notice)
    assert actual.license == "A" and actual.cosine == pytest.approx(cosine, 1e-5)


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).collect() == []
