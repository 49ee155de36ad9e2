"""Test license matching against a brute-force comparison. Copyright holders are fictional."""

import random
import re
import textwrap
from importlib import metadata
from pathlib import Path

import pytest

from loadcast.llm.license_templates import standard_templates
from loadcast.llm.licenses import SPAN_GAPS, find_licenses, scan_licenses
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan

SOURCE_FILE = """/*
 * Copyright (C) 2021 Made-up Holder. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify it
 * under the terms of the GNU General Public Licence as published by the Free
 * Software Foundation; either version 2 of the Licence, or any later version.
 */

int main(void) { return 0; }
"""

SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    **{
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "LGPL-2.1")
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
}


def read_package_file(package, name):
    return next(
        file for file in metadata.files(package) if file.name == name
    ).read_text()


def extract_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def extract_passages(line, known_bigrams):
    """Return the full normalized line and its spans of known bigrams."""
    words = re.findall(r"[^\W_]+", line.lower())
    passages = {" ".join(words)}
    for max_gap in SPAN_GAPS:
        spans = []
        for position in (
            i
            for i, bigram in enumerate(zip(words, words[1:]))
            if bigram in known_bigrams
        ):
            if not spans or position - spans[-1][-1] - 1 > max_gap:
                spans.append([])
            spans[-1].append(position)
        passages.update(" ".join(words[span[0] : span[-1] + 2]) for span in spans)
    return passages


def between_paragraphs(text):
    return f"{generate_text(1, 300)}\n\n{text}\n\n{generate_text(2, 300)}"


def as_file_header(text):
    return textwrap.indent(textwrap.fill(text), "# ") + "\n" + generate_text(3, 300)


def within_a_line(text):
    return " ".join(
        f"{generate_text(4, 100)} Some of the time. {text} Back to the {generate_text(5, 99)}".split()
    )


def after_a_copyright(text):
    return " ".join(f"Copyright 2020 Holder. {text}".split())


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(4)
    sizes = (2, 3, 5, 8, 13, 21, 34, 55, 89)
    templates = [
        (f"L{size:02}", " ".join(generate_text(0, 99).split()[:size])) for size in sizes
    ]
    templates.append(("A twin", templates[3][1]))

    def add_noise(text):
        words = [word for word in text.split() if rng.random() > 0.05]
        return " ".join(words + generate_text(1, rng.randint(0, len(words))).split())

    rows = list(enumerate(add_noise(rng.choice(templates)[1]) for _ in range(400)))
    expected = []
    template_bigrams = {name: extract_bigrams(template) for name, template in templates}
    for doc_id, text in rows:
        for passage in extract_passages(text, set().union(*template_bigrams.values())):
            bigrams = extract_bigrams(passage)
            dice = {
                name: 2 * len(bigrams & reference) / (len(bigrams) + len(reference))
                for name, reference in template_bigrams.items()
            }
            name = max(sorted(dice), key=dice.get)
            if dice[name] >= threshold:
                expected.append((doc_id, name, dice[name], passage))

    matches_df = find_licenses(create_documents_df(spark, rows), templates, threshold)
    assert expected
    assert_same_rows(matches_df.collect(), expected)


def test_detects_licenses_in_notices_headers_and_full_texts(spark):
    def get_longest_template(name):
        return max(
            (text for license_id, text in standard_templates() if license_id == name),
            key=len,
        )

    expected = {
        f"{generate_text(1, 20_000)}\nReleased under the MIT License.\n{generate_text(2, 90)}": [
            "MIT"
        ],
        f"{generate_text(3, 90)}\nLICENCED UNDER CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "# SPDX-License-Identifier: Apache-2.0\r\nimport os": ["Apache-2.0"],
        SOURCE_FILE: ["GPL-2.0", "LicenseRef-All-Rights-Reserved"],
        "Copyright 1999 Made-up Holder\n\n"
        + get_longest_template("BSD-2-Clause"): ["BSD-2-Clause"],
        get_longest_template("BSD-3-Clause").replace(
            "the copyright holder", "Made-up Holder"
        ): ["BSD-3-Clause"],
        "The MIT License is one that many people talk about under trees.": [],
    }
    results = (
        scan_licenses(create_documents_df(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in results] == list(expected.values())
    assert (results[4].license, results[4].dice) == (
        "LicenseRef-All-Rights-Reserved",
        1.0,
    )


def test_detects_license_on_copyright_line(spark):
    longest_templates = dict(
        sorted(standard_templates(), key=lambda template: len(template[1]))
    )
    expected = {
        "Copyright (c) 2020 Foo " + " ".join(longest_templates["MIT"].split()): ["MIT"],
        "/* Copyright 2020 Acme. SPDX-License-Identifier: MIT */": ["MIT"],
        "(c) 2024 Foo. Text is available under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Copyright 2020 Acme and contributors": [],
    }
    results = (
        scan_licenses(create_documents_df(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in results] == list(expected.values())


def test_different_copyright_holder_does_not_lower_score(spark):
    templates = [
        ("Own", "Copyright 1999 Made-up Holder\nShare this with your friends.")
    ]
    text = "Copyright 2020 Acme Sprockets and Sons\nShare this with your friends."
    assert (
        scan_licenses(create_documents_df(spark, [(1, text)]), templates).first().dice
        == 1.0
    )


@pytest.mark.parametrize(
    "laid_out", [between_paragraphs, as_file_header, within_a_line, after_a_copyright]
)
def test_detects_every_template_embedded_in_text(spark, laid_out):
    names, texts = zip(*standard_templates())
    texts = [
        text.replace("the copyright holder", "Made-up Holder Ltd") for text in texts
    ]
    result_df = scan_licenses(
        create_documents_df(spark, list(enumerate(map(laid_out, texts))))
    )
    assert_same_rows(
        result_df.select("doc_id", "license").collect(), list(enumerate(names))
    )


def test_detects_licenses_of_installed_packages(spark):
    apache, bsd = (
        read_package_file("packaging", f"LICENSE.{suffix}")
        for suffix in ("APACHE", "BSD")
    )
    mozilla = read_package_file("hypothesis", "LICENSE.txt")
    mozilla = mozilla[mozilla.index("1. Definitions") : mozilla.rindex("Exhibit A")]
    expected = {
        apache: ["Apache-2.0"],
        mozilla: ["MPL-2.0"],
        within_a_line(f"{apache} {bsd} {mozilla}"): [
            "Apache-2.0",
            "BSD-2-Clause",
            "MPL-2.0",
        ],
    }
    results = (
        scan_licenses(create_documents_df(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert "APPENDIX" not in apache and results[0].licenses == ["Apache-2.0"]
    # The MPL text mentions other licenses by name, so those are reported too.
    assert all(
        set(names) <= set(row.licenses)
        for row, names in zip(results, expected.values())
    )
    assert results[1].license == "MPL-2.0"


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="The system has no folder of licences."
)
def test_detects_system_license_files(spark):
    texts = [(SYSTEM_LICENSE_DIR / name).read_text() for name in SYSTEM_LICENSE_FILES]
    texts += [text.partition("END OF TERMS AND CONDITIONS")[0] for text in texts]
    results = (
        scan_licenses(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in results] == 2 * list(SYSTEM_LICENSE_FILES.values())
    assert not any({"GFDL-1.2", "GFDL-1.3"} <= set(row.licenses) for row in results)


def test_detects_notice_surrounded_by_phrases_from_long_licenses(spark):
    text = "You may copy the work. All rights reserved. If you do not agree, do not use the work."
    result_df = scan_licenses(create_documents_df(spark, [(1, text)]))
    assert result_df.first().licenses == ["LicenseRef-All-Rights-Reserved"]


def test_detects_two_licenses_in_one_paragraph(spark):
    longest_templates = dict(
        sorted(standard_templates(), key=lambda template: len(template[1]))
    )
    text = within_a_line(
        f"{longest_templates['MIT']} {longest_templates['BSD-2-Clause']}"
    )
    assert scan_licenses(create_documents_df(spark, [(1, text)])).first().licenses == [
        "BSD-2-Clause",
        "MIT",
    ]


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_returns_one_empty_result_per_id_when_no_license_matches(spark, rows):
    result_df = scan_licenses(create_documents_df(spark, rows))
    assert_same_rows(
        result_df.collect(), [(doc_id, None, None, []) for doc_id in dict(rows)]
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
