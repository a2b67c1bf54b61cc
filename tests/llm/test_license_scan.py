import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from ledgerflow.llm.license_scan import TemplateIndex, find_licenses
from ledgerflow.llm.license_templates import LICENSE_TEXTS, TEMPLATES
from ledgerflow.llm.license_texts import FULL_LICENSE_TEXTS
from tests.llm.support import documents, edge_case_rows, random_text


def scan(index, texts):
    return index.scan(
        pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    )["matches"]


def brute_force_license_scan(text, templates, min_dice):
    """Compare every contiguous word span with every template, without pruning."""
    word_spans = [match.span() for match in re.finditer(r"\S+", text)]
    candidates = []
    selected = []
    template_bigrams = [
        (name, Counter(pairwise(template.split()))) for name, template in templates
    ]
    for start, end in (
        (a[0], b[1]) for i, a in enumerate(word_spans) for b in word_spans[i:]
    ):
        passage_bigrams = Counter(pairwise(text[start:end].split()))
        for template_idx, (name, bigrams) in enumerate(template_bigrams):
            overlap = (passage_bigrams & bigrams).total()
            total = passage_bigrams.total() + bigrams.total()
            if (dice := 2 * overlap / total) >= min_dice:
                candidates.append(
                    (total - 3 * overlap, start, end, -dice, template_idx, name, dice)
                )
    for _, start, end, _, _, name, dice in sorted(candidates):
        if all(end <= other[2] or start >= other[3] for other in selected):
            selected.append((name, dice, start, end))
    return sorted(selected, key=lambda match: match[2])


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruned_scan_matches_brute_force(min_dice):
    rng = random.Random(10)
    templates = [
        (f"T{n}", " ".join(rng.choices("abcd", k=rng.randint(3, 14)))) for n in range(8)
    ]
    texts = [
        "\n".join(" ".join(rng.choices("abcde", k=rng.randint(1, 6))) for _ in range(8))
        for _ in range(150)
    ]
    expected = [brute_force_license_scan(text, templates, min_dice) for text in texts]
    assert sum(map(len, expected)) > 10
    assert scan(TemplateIndex(templates, min_dice), texts) == expected


def test_each_builtin_template_matches_its_own_license():
    results = scan(TemplateIndex(TEMPLATES, 0.85), [text for _, text in TEMPLATES])
    assert [
        [(match.license, match.dice) for match in matches] for matches in results
    ] == [[(n, 1)] for n, _ in TEMPLATES]


def test_detects_embedded_licenses_despite_wrapping_and_edits(spark):
    rng = random.Random(11)
    license_comment = textwrap.indent(
        textwrap.fill(LICENSE_TEXTS["MIT"].replace("sell", "rent"), 50), " * "
    )
    rows = [
        (1, f"{random_text(rng, 30)}\n{license_comment}\n{random_text(rng, 30)}"),
        (2, "😀 Hello. LICENSED under CC BY–NC 4.0! Bye.\r\nAll rights reserved."),
        (3, f"{random_text(rng, 200_000)}\n{LICENSE_TEXTS['BSD-3-Clause']}"),
        (
            4,
            "This work is licensed under the Frobnicate License. The bar is licensed under the city's rules.",
        ),
        *edge_case_rows(),
    ]
    results = find_licenses(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    matches = {row.doc_id: row.matches for row in results if row.matches}
    names = {
        doc_id: [match.license for match in doc_matches]
        for doc_id, doc_matches in matches.items()
    }
    assert names == {
        1: ["MIT"],
        2: ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
        3: ["BSD-3-Clause"],
    }
    assert 0.95 < matches[1][0].dice < 1
    assert (
        rows[1][1][matches[2][0].start : matches[2][0].end]
        == "LICENSED under CC BY–NC 4.0!"
    )


def test_empty_templates_or_empty_input_return_no_matches(spark):
    assert scan(TemplateIndex([], 0.85), ["All rights reserved."]) == [[]]
    assert find_licenses(documents(spark, [])).count() == 0


def test_detects_spdx_tags_in_any_comment_style():
    tags = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "/* SPDX-License-Identifier: LGPL-3.0-only */": ["LGPL-3.0"],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: CC-BY-NC-SA-3.0": [],
        "# SPDX-License-Identifier: Frobnicate": [],
    }
    results = scan(
        TemplateIndex(TEMPLATES, 0.85),
        [f"{tag}\nint main() {{ return 0; }}" for tag in tags],
    )
    assert [[match.license for match in matches] for matches in results] == list(
        tags.values()
    )


def test_detects_notices_inside_longer_sentences():
    # These notices and the names in them are synthetic test data.
    notices = [
        (
            "",
            "This project is licensed under the MIT License",
            " - see the LICENSE.md file for details.",
            "MIT",
        ),
        ("This library is ", "released under the MIT License.", "", "MIT"),
        ("Photo by Jo Doe, ", "licensed under CC BY-NC 4.0.", "", "CC-BY-NC-4.0"),
        (
            "Copyright 2020 Acme Ltd, ",
            "all rights reserved.",
            "",
            "LicenseRef-All-Rights-Reserved",
        ),
        (
            "İzmir 😀 by night (",
            "licensed under CC BY 4.0",
            ", 2021) is on the cover.",
            "CC-BY-4.0",
        ),
    ]
    results = scan(
        TemplateIndex(TEMPLATES, 0.85), ["".join(notice[:3]) for notice in notices]
    )
    assert sum(map(len, results)) == len(notices)
    assert results == [
        [(name, 1, len(prefix), len(prefix + notice))]
        for prefix, notice, _, name in notices
    ]


def test_does_not_match_other_license_versions():
    # These notices are synthetic test data.
    texts = [
        "This work is licensed under CC BY-NC 3.0 and may be shared.",
        "This project is licensed under the Apache License, Version 1.1, as before.",
        "# SPDX-License-Identifier: LGPL-2.0-only",
    ]
    assert scan(TemplateIndex(TEMPLATES, 0.85), texts) == [[], [], []]


@pytest.mark.parametrize("name", FULL_LICENSE_TEXTS)
def test_detects_full_license_text_without_appendix(name):
    rng = random.Random(12)
    terms = " ".join(FULL_LICENSE_TEXTS[name].split()).split("END OF TERMS")[0]
    [matches] = scan(
        TemplateIndex(TEMPLATES, 0.85),
        [f"{random_text(rng, 30)}\n{terms}\n{random_text(rng, 30)}"],
    )
    assert [match.license for match in matches] == [name]
    assert matches[0].end - matches[0].start > 0.95 * len(terms)
