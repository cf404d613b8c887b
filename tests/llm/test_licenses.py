import re
from random import Random

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    prose,
)
from tests.support import assert_same_rows, get_physical_plan
from voltrail.llm.license_templates import TEMPLATES
from voltrail.llm.licenses import LicenseIndex, compute_min_bands, scan_licenses
from voltrail.llm.words import ASCII_SYMBOL_TRANSLATION, TokenizedTexts

INDEX = LicenseIndex()


def shingles(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text, template):
    text_shingles = shingles(text)
    template_shingles = set(shingles(template))
    window_size = int(1.25 * len(shingles(template)))
    return max(
        len(template_shingles.intersection(text_shingles[start : start + window_size]))
        for start in range(len(text_shingles) + 1)
    ) / len(template_shingles)


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{prose(n, n)}\n{text.upper()}\n{prose(20, n)}".encode()
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    assert [[match[:2] for match in matches] for matches in INDEX.scan(texts)] == [
        [(name, 1.0)] for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_scan_matches_brute_force(rows_per_band):
    rng = Random(0)
    templates = [(f"license {n}", prose(n, n)) for n in (3, 9, 30, 70, 200)]
    notices = (rng.choice(templates)[1] for _ in range(150))
    edited_notices = (
        make_near_duplicate(notice, len(notice) * (n % 4) // 200, n)
        for n, notice in enumerate(notices)
    )
    texts = [
        f"{prose(n % 40, -n)} {notice} {prose(n % 3, n)}"
        for n, notice in enumerate(edited_notices)
    ]
    actual = LicenseIndex(templates, rows_per_band=rows_per_band).scan(
        [text.encode() for text in texts]
    )
    containments = [
        {name: best_containment(text, template) for name, template in templates}
        for text in texts
    ]
    expected = [
        {name: score for name, score in scores.items() if score >= 0.8}
        for scores in containments
    ]
    assert [
        {name: score for name, score, *_ in matches} for matches in actual
    ] == expected
    assert {} in expected and any(
        0.8 <= score < 0.9 for scores in expected for score in scores.values()
    )


def test_unrelated_text_produces_few_candidates():
    tokenized = TokenizedTexts(
        [prose(300, n).encode() for n in range(300)], ASCII_SYMBOL_TRANSLATION
    )
    assert len(INDEX.candidates(*tokenized.shingles(3))) <= 3


@pytest.mark.parametrize(("similarity", "rows"), [(1 / 16, 1), (0.3, 2), (0.9, 5)])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity, rows):
    n_bands = compute_min_bands(similarity, rows, 1e-6)
    miss_probability = 1 - similarity**rows
    assert miss_probability**n_bands <= 1e-6 < miss_probability ** (n_bands - 1)


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseIndex([("MIT", "MIT License")])


def test_returns_licenses_and_match_offsets_for_every_row(spark):
    dual_licensed = "Voilà 😀: released under the MIT License, or licensed under the Apache License (Version 2.0)"
    result = scan_licenses(
        documents(
            spark,
            [
                (1, dual_licensed),
                (2, f"{LONG_TEXT} All rights reserved."),
                *EDGE_CASE_ROWS,
            ],
        )
    )
    expected_licenses = [
        (1, ["Apache-2.0", "MIT"]),
        (2, ["LicenseRef-All-Rights-Reserved"]),
    ]
    assert_same_rows(
        result.drop("matches"),
        [*expected_licenses, *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)],
    )
    matched_texts = [
        dual_licensed[match.start : match.end]
        for match in result.filter("doc_id = 1").first().matches
    ]
    assert matched_texts == [
        "under the MIT License",
        "licensed under the Apache License (Version 2.0",
    ]
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert scan_licenses(documents(spark, [])).collect() == []
