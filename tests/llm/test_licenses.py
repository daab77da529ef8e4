"""Test licence scanning on handwritten cases and against brute-force matching of every span and template."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from amberline.llm import queries
from amberline.llm.license_templates import TEMPLATES, LicenseTemplate
from amberline.llm.licenses import scan_licenses
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_passthrough,
    prose,
    collect_records,
    read_sample_rows,
)


def brute_force_matches(
    words: list[str], templates: list[LicenseTemplate], min_dice: float
) -> list[dict]:
    candidates = []
    for template_index, template in enumerate(templates):
        template_bigrams, best_by_start = Counter(pairwise(template.text.split())), {}
        for start, last in combinations(range(len(words)), 2):
            overlap = (
                Counter(pairwise(words[start : last + 1])) & template_bigrams
            ).total()
            total_bigrams = last - start + template_bigrams.total()
            if (
                template_bigrams[words[start], words[start + 1]]
                and 2 * overlap / total_bigrams > best_by_start.get(start, [0])[-1]
            ):
                best_by_start[start] = (
                    total_bigrams - 3 * overlap,
                    start,
                    template_index,
                    last + 1,
                    2 * overlap / total_bigrams,
                )
        candidates += [
            match for match in best_by_start.values() if match[-1] >= min_dice
        ]
    covered_positions, matches = set(), []
    for _, start, template_index, end, dice in sorted(candidates):
        if covered_positions.isdisjoint(range(start, end)):
            covered_positions.update(range(start, end))
            matches.append(
                {
                    "license_id": str(template_index),
                    "dice": dice,
                    "first_word": start,
                    "n_words": end - start,
                }
            )
    return sorted(matches, key=lambda match: match["first_word"])


@pytest.mark.parametrize("min_dice", [0.6, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(9)
    templates = [
        LicenseTemplate(str(n), " ".join(rng.choices("abcde", k=4 + 2 * n)))
        for n in range(6)
    ]
    texts = [rng.choices("abcdex", k=rng.randrange(30)) for _ in range(120)]
    scanned_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, texts))), templates, min_dice
    )
    expected = [
        (n, brute_force_matches(words, templates, min_dice))
        for n, words in enumerate(texts)
    ]
    assert any(matches for _, matches in expected)
    assert (
        sorted(collect_rows(scanned_df.select("doc_id", "license_matches"))) == expected
    )


def test_detects_notices_and_full_texts_regardless_of_formatting(spark):
    mit, _, _, bsd = (template.text for template in TEMPLATES[:4])
    cases = [
        *((text, []) for text in EDGE_CASE_TEXTS),
        *(
            (f"{prose(1, 20)}\n{template.text}\n{prose(2, 20)}", [template.license_id])
            for template in TEMPLATES
        ),
        (
            "/* "
            + mit.upper().replace("\n", "\n * ").replace("FREE OF CHARGE", "GRATIS")
            + " */",
            ["MIT"],
        ),
        (bsd.replace("the copyright holder", "Example Ltd"), ["BSD-3-Clause"]),
        (
            "Distributed under the MIT licence; photos: all rights reserved.",
            ["All-Rights-Reserved", "MIT"],
        ),
        ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        (
            "Released under the Example License. She studied at MIT and got a driving license.",
            [],
        ),
        ("This work is licensed under the GNU General Public License, version 7.", []),
        (prose(3, 100_000) + " Released under the ISC License", ["ISC"]),
    ]
    rows = collect_and_check_passthrough(
        scan_licenses(documents(spark, [(None, text) for text, _ in cases * 2]))
    )
    assert len(rows) == 2 * len(cases)
    assert {row["text"]: row["licenses"] for row in rows} == dict(cases)


def test_distinguishes_similar_licenses(spark):
    header = """# This library is free software; you can redistribute it and/or modify it under the terms of the GNU {}
        # General Public License as published by the Free Software Foundation; either version {} of the License, or
        # (at your option) any later version."""
    grant = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted{}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""
    condition = ", provided that the above copyright notice and this permission notice appear in all copies"
    cases = {
        header.format("", 2): ["GPL-2.0"],
        header.format("", 3): ["GPL-3.0"],
        header.format("Library", 2): ["LGPL-2.0"],
        header.format("Lesser", 2.1): ["LGPL-2.1"],
        header.format("Lesser", 3): ["LGPL-3.0"],
        header.format("Affero", 3): ["AGPL-3.0"],
        grant.format(""): ["0BSD"],
        grant.format(condition): ["ISC"],
        "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": [
            "LGPL-3.0"
        ],
        "   Apache License\n   Version 2.0, January 2004\n\nTERMS AND CONDITIONS": [
            "Apache-2.0"
        ],
        "Eclipse Public License - v 2.0": ["EPL-2.0"],
    }
    assert (
        dict(
            collect_rows(
                scan_licenses(documents(spark, enumerate(cases))).select(
                    "text", "licenses"
                )
            )
        )
        == cases
    )


def test_query_matches_notices_in_sample_data(spark, sample_dir):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    actual = dict(
        collect_rows(
            queries.document_licenses(spark, sample_dir).select("doc_id", "licenses")
        )
    )
    texts = {
        doc["doc_id"]: " ".join(doc["text"].lower().split())
        for doc in read_sample_rows(sample_dir, "documents")
    }
    assert actual == {
        n: ",".join(name for name in notices if notices[name] in text)
        for n, text in texts.items()
    }


def test_empty_inputs(spark):
    assert collect_records(scan_licenses(documents(spark, []))) == []
    assert (
        collect_records(
            scan_licenses(documents(spark, [(1, "All rights reserved")]), [])
        )[0]["licenses"]
        == []
    )
