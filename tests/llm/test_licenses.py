"""Tests for license detection, TF-IDF similarity and directory inheritance. Authors and projects are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import records, to_sorted_tuples
from tickstrata.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    Template,
    load_templates,
)
from tickstrata.llm.licenses import (
    UNRECOGNISED,
    scan_licenses,
    compute_template_similarities,
)
from tickstrata.sources.literal import literal_table

SCHEMA = "doc_id long, repository string, path string, text string"
LICENSE_TEXTS = {
    template.license: template.text
    for template in TEMPLATES
    if len(template.text) > 150
}


def make_license_header(license_text):
    return textwrap.indent(
        f"Copyright (C) 2019 Example Works\n\n{textwrap.fill(license_text, 60)}", " * "
    )


NOTICES = {
    f"{generate_text(1, 30_000)}\nReleased under the MIT License.": "MIT",
    f"{generate_text(2, 50)} Licensed under CC BY-NC 4.0. {' '.join(map(str, range(500)))}": "CC-BY-NC-4.0",
    "Photo: A. Nobody\nLicensed under CC BY 4.0.": "CC-BY-4.0",
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": "CC-BY-SA-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0.": "Apache-2.0",
    "// SPDX-License-Identifier: GPL-2.0\nint main() {}": "GPL-2.0",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Copyright 2020 Example Works. All rights reserved.": ALL_RIGHTS_RESERVED,
    "Copyright 2020 Example Works. All rights reserved.\nDistributed under the MIT license.": "MIT",
    **{
        f"/*\n{make_license_header(text)}\n */\n{generate_text(4, 200)}": name
        for name, text in LICENSE_TEXTS.items()
    },
    "She renewed her driving licence under the new rules.": None,
    "The rights of the child are discussed in version 3 of the report.": None,
    "Licensed under the Frobnitz License.": None,
    "Er kam mit dem Zug. The distribution of work is uneven.": None,
    generate_text(5, 300): None,
    **dict.fromkeys(EDGE_CASE_TEXTS),
}


def test_detects_notices_at_any_position_without_false_positives(spark):
    rows = [
        (doc_id, "repo", f"{doc_id}.txt", text) for doc_id, text in enumerate(NOTICES)
    ]
    actual = records(scan_licenses(documents(spark, rows, SCHEMA)).orderBy("doc_id"))
    assert [row["license"] for row in actual] == list(NOTICES.values())
    assert all(row["basis"] == ("own" if row["license"] else "none") for row in actual)


def detect_declared_licenses(spark, texts, **options):
    """Scan each text as a source file next to an MIT LICENSE file; return its declared license or None if inherited."""
    rows = [(doc_id, "r", f"{doc_id}.c", text) for doc_id, text in enumerate(texts)]
    files_df = documents(
        spark, [*rows, (-1, "r", "LICENSE", LICENSE_TEXTS["MIT"])], SCHEMA
    )
    results = records(
        scan_licenses(files_df, **options).filter("doc_id >= 0").orderBy("doc_id")
    )
    return [row["license"] if row["basis"] == "own" else None for row in results]


def test_detects_every_template_at_any_position_in_source_file(spark):
    filler_text = (
        "Most of the river froze, and nobody in the village went out on it.\n" * 20
    )
    cases = [
        (text, name)
        for name, license_text in TEMPLATES
        for text in (
            license_text,
            f"/*\n{make_license_header(license_text)}\n */\n{generate_text(7, 100)}",
            f"{generate_text(8, 600)} {license_text}\n{generate_text(9, 100)}",
            f"{filler_text}{textwrap.fill(license_text, 25)}\n{filler_text}",
        )
    ]
    texts, names = zip(*cases)
    assert detect_declared_licenses(spark, texts) == list(names)


def test_detects_notices_without_legal_keywords_but_ignores_bare_names_and_versions(
    spark,
):
    expected = {
        "released under CC-BY-NC 4.0": "CC-BY-NC-4.0",
        "Copyright 2020 Example Works\nThis work is released under the GPLv2.": "GPL-2.0",
        "Released under MIT": "MIT",
        "// AGPLv3": "AGPL-3.0",
        "Licence: MIT": "MIT",
        "Komm mit.": None,
        "version = 1.1": None,
        "2.1": None,
        "Start the Apache server.": None,
    }
    assert detect_declared_licenses(spark, expected) == list(expected.values())


def test_uses_custom_templates_and_threshold(spark):
    templates = [
        *TEMPLATES,
        Template("Frobnitz", "Share freely."),
        Template("Quux", "Take it and go your own way."),
    ]
    texts = [
        f"{generate_text(10, 200)}\n{notice}"
        for notice in ("Share freely.", "Take it and")
    ]
    assert detect_declared_licenses(
        spark, texts, templates=templates, min_similarity=0.3
    ) == ["Frobnitz", "Quux"]


def test_license_file_title_takes_precedence_over_cited_licenses(spark):
    body = f"{generate_text(6, 200)}\nThis work is licensed under the GNU Affero General Public License, version 3.\n"
    expected_by_title = {
        "   GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007": "GPL-3.0",
        "\r\nGNU GENERAL PUBLIC LICENSE\r\nVersion 2, June 1991": "GPL-2.0",
        "### GNU LESSER GENERAL PUBLIC LICENSE\n\nVersion 2.1, February 1999": "LGPL-2.1",
        "GNU Free Documentation License\nVersion 1.3, 3 November 2008": "GFDL-1.3",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
        "Boost Software License - Version 1.0 - August 17th, 2003": "BSL-1.0",
        "All rights reserved.": "AGPL-3.0",
        "Terms of Example Works": "AGPL-3.0",
    }
    texts = [f"{title}\n\n{body}" for title in expected_by_title]
    rows = [
        (doc_id, "r", f"{doc_id}/COPYING", text) for doc_id, text in enumerate(texts)
    ]
    actual = dict(
        to_sorted_tuples(
            scan_licenses(documents(spark, rows, SCHEMA)).select("doc_id", "license")
        )
    )
    assert actual == dict(enumerate(expected_by_title.values()))


def test_similarities_match_reference_tfidf_cosine(spark):
    def count_terms(text):
        words = re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower())
        return Counter([*words, *map(" ".join, pairwise(words))])

    licenses = {template.license for template in TEMPLATES}
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in count_terms(text)
        }
    )

    def compute_tfidf(text):
        idf = {
            term: (
                math.log((len(licenses) + 1) / doc_freq[term]) if doc_freq[term] else 1
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    texts = [
        "Released under the MIT License by the the author.",
        make_license_header(LICENSE_TEXTS["GPL-2.0"]),
    ]
    expected = {}
    for passage_id, passage_vector in enumerate(map(compute_tfidf, texts)):
        for name, text in TEMPLATES:
            if cosine := sum(
                weight * passage_vector.get(term, 0)
                for term, weight in compute_tfidf(text).items()
            ):
                expected[passage_id, name] = max(
                    cosine, expected.get((passage_id, name), 0)
                )
    actual = compute_template_similarities(
        literal_table(spark, list(enumerate(texts)), "passage int, text string")
    )
    assert {row[:2]: row[2] for row in to_sorted_tuples(actual)} == pytest.approx(
        expected, abs=1e-8
    )


def test_files_inherit_license_from_nearest_directory_in_same_repository(spark):
    files = [
        ("a", "LICENSE", LICENSE_TEXTS["MIT"], "MIT", "LICENSE"),
        ("a", "src/deep/er/main.c", "code", "MIT", "LICENSE"),
        ("a", "src/deep/er/main.c", "code", "MIT", "LICENSE"),
        ("a", "src/license.py", None, "MIT", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "lib/COPYING.txt",
        ),
        (
            "a",
            "lib/LICENSE-NOTE",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "lib/LICENSE-NOTE",
        ),
        ("a", "./lib//x\\y.c", "", "GPL-3.0", "lib/COPYING.txt"),
        ("a", "lib/own.c", "SPDX-License-Identifier: ISC", "ISC", "lib/own.c"),
        ("a", "lib2/z.c", "code", "MIT", "LICENSE"),
        ("a", "vendor/licence.md", "Ask us first.", UNRECOGNISED, "vendor/licence.md"),
        ("a", "vendor/v.c", "code", UNRECOGNISED, "vendor/licence.md"),
        ("a", "", "code", "MIT", "LICENSE"),
        ("a", None, "code", None, None),
        ("a", None, "Released under the MIT License.", "MIT", None),
        ("b", "lib/x.c", "code", None, None),
        (None, "docs/LICENSE", None, UNRECOGNISED, "docs/LICENSE"),
        (None, "docs/page", "words", UNRECOGNISED, "docs/LICENSE"),
        (None, "above", "words", None, None),
    ]
    actual = scan_licenses(
        documents(spark, [(None, *file[:3]) for file in files], SCHEMA)
    )
    assert Counter(
        to_sorted_tuples(actual.select("repository", "path", "license", "evidence"))
    ) == Counter((*file[:2], *file[3:]) for file in files)


def test_inheritance_in_skewed_random_trees_matches_nearest_ancestor_lookup(
    spark, as_if_huge
):
    rng = random.Random(1)
    folders = [tuple(rng.choices("abc", k=rng.randrange(6))) for _ in range(400)]
    declared = {
        folder: rng.choice(sorted(LICENSE_TEXTS)) for folder in folders[:40] if folder
    }
    rows = [
        (None, "r", "/".join([*folder, "LICENSE"]), LICENSE_TEXTS[name])
        for folder, name in declared.items()
    ]
    rows += [
        (doc_id, "r", "/".join([*folder, f"{doc_id}.txt"]), "text")
        for doc_id, folder in enumerate(folders)
    ]
    actual = dict(
        to_sorted_tuples(
            scan_licenses(documents(spark, rows, SCHEMA)).select("doc_id", "license")
        )
    )
    for doc_id, folder in enumerate(folders):
        ancestor_licenses = [
            declared[folder[:depth]]
            for depth in range(len(folder) + 1)
            if folder[:depth] in declared
        ]
        assert actual[doc_id] == (ancestor_licenses[-1] if ancestor_licenses else None)


def test_loads_templates_from_directory(spark, tmp_path):
    (tmp_path / "Frobnitz-1.0.txt").write_text("Licensed under the Frobnitz License.")
    df = documents(
        spark, [(1, "r", "a", "Licensed under the Frobnitz License.")], SCHEMA
    )
    actual = scan_licenses(df, load_templates(str(tmp_path)))
    assert to_sorted_tuples(actual.select("license", "similarity")) == [
        ("Frobnitz-1.0", 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [], SCHEMA)).collect() == []
