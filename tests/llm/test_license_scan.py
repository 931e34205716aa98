"""Tests that the license scan's filtered join matches a brute-force comparison of blocks and templates."""

import random

import pytest

from datalathe.llm.license_scan import (
    PHRASES,
    SPDX_LABELS,
    Template,
    scan_licenses,
    collect_templates,
)
from tests.llm import plain


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_template_matches_equal_brute_force(documents, percent):
    rng = random.Random(percent)
    templates = [
        Template(f"t{n}", plain.random_text(n, rng.randint(2, 14), 25))
        for n in range(20)
    ]
    blocks = [
        [
            plain.random_text(rng.randrange(10**6), rng.randint(1, 30), 30)
            for _ in range(4)
        ]
        for _ in range(60)
    ]
    docs = documents([". ".join(doc_blocks) for doc_blocks in blocks])
    word_sets = [set(template.text.split()) for template in templates]
    rows = plain.collect_sorted(scan_licenses(docs, templates, threshold=percent / 100))
    for row, doc_blocks in zip(rows, blocks, strict=True):
        pairs = [
            (b, t, set(block.split()), words)
            for b, block in enumerate(doc_blocks)
            for t, words in enumerate(word_sets)
        ]
        scored = [
            (b, t, f"t{t}", len(block & words) / len(words))
            for b, t, block, words in pairs
        ]
        assert list(map(tuple, row.matches)) == [
            match for match in scored if match[-1] >= percent / 100
        ]
    assert sum(len(row.matches) for row in rows) > 50


def test_phrase_positions_match_reference(documents):
    rng = random.Random(0)
    parts = [
        "Under the",
        "MIT",
        "License",
        "apache license.",
        "version 2",
        "CC BY",
        "nc",
        "é",
        "İ",
        "\n\n",
        "-",
        "_",
    ]
    texts = [
        rng.choice([" ", " ", ". ", ""]).join(rng.choices(parts, k=40))
        for _ in range(200)
    ] + [None]
    rows = plain.collect_sorted(scan_licenses(documents(texts), templates=[]))
    assert [list(map(tuple, row.places)) for row in rows] == [
        plain.find_phrase_positions(text, PHRASES) for text in texts
    ]
    assert [row.n_words for row in rows] == [
        len(plain.tokenize(text, plain.ALPHANUMERIC_PATTERN)) for text in texts
    ]
    assert {label for row in rows for label in row.labels} == set(PHRASES.values())


def test_assigns_most_specific_license_label(documents):
    cases = {
        "Intro. This work is licensed under the GNU\n * General Public License, version 3.": [
            "gpl-3"
        ],
        "Licensed under the GNU Lesser General Public License, version 3.": ["lgpl-3"],
        "Licensed under CC BY-SA 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-sa",
        ],
        "Released under the BSD License": ["bsd"],
        "This source file is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "mpl-2"
        ],
        "All seats are reserved. Know your rights.": [],
        "All seats are reserved for holders of rights.": [],
        "Fotos mit Text, licensed under the Apache License, Version 2.0": ["apache-2"],
        "Released under the MIT Licence": ["mit"],
        "Avec sa photo, licensed under CC BY 4.0": ["cc-by"],
        "Licensed under CC BY 4.0 for sa, cc by sara": ["cc-by"],
        "Licensed by the port, under 4.0 cc of fuel": [],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": [
            "cc-by-nd"
        ],
    }
    rows = plain.collect_sorted(scan_licenses(documents(list(cases))))
    assert [row.labels for row in rows] == list(cases.values())
    assert rows[0].score == 1 and 0.8 <= rows[4].score < 1 and rows[5].score == 0


def test_labels_spdx_identifiers_and_short_license_headers(documents):
    cases = {
        f"// SPDX-License-Identifier: {name}\nint x = 3;": [label]
        for name, label in SPDX_LABELS.items()
    }
    cases |= {
        "/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) */": [
            "bsd",
            "gpl-2",
        ],
        "# SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2", "mit"],
        "# SPDX-License-Identifier: LicenseRef-Own-2.0": [],
        "Released under the GPLv3.": ["gpl-3"],
        "Distributed under the Boost Software License, Version 1.0.": ["boost"],
    }
    assert [
        row.labels
        for row in plain.collect_sorted(scan_licenses(documents(list(cases))))
    ] == list(cases.values())


def test_collects_templates_from_table(table):
    rows = [("own", "For staff use only", "staff")] * 2
    rows += [("bare", "No copies", None), (None, "x", ""), ("x", None, "")]
    expected = [
        Template("bare", "No copies"),
        Template("own", "For staff use only", "staff"),
    ]
    assert (
        collect_templates(table(rows, "label STRING, text STRING, key_words STRING"))
        == expected
    )
    with pytest.raises(ValueError, match="unknown columns"):
        collect_templates(table([], "name STRING, text STRING"))


def test_rejects_template_without_words(documents):
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(documents(["text"]), [Template("none", "...")])


def test_distinguishes_related_licenses(documents):
    gnu = {
        "gpl-2": ("", 2),
        "gpl-3": ("", 3),
        "lgpl-2": ("Lesser ", 2.1),
        "lgpl-3": ("Lesser ", 3),
    }
    notice = "Licensed under the GNU {}General Public License, version {}."
    notices = {
        label: notice.format(*parts)
        for label, parts in (gnu | {"agpl-3": ("Affero ", 3)}).items()
    }
    cc_terms = {
        "": "",
        "-sa": "-ShareAlike",
        "-nc": "-NonCommercial",
        "-nc-sa": "-NonCommercial-ShareAlike",
    }
    for code, name in cc_terms.items():
        notices[f"cc-by{code}"] = (
            f"Text is available under the Creative Commons Attribution{name} License."
        )
    rows = plain.collect_sorted(scan_licenses(documents(notices.values())))
    assert [row.labels for row in rows] == [[label] for label in notices]
