import random
import re
from itertools import pairwise
from math import ceil

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    apply_random_edits,
    prose,
    read_sample_rows,
    to_tuples,
)
from tideledger.llm.license_scan import (
    ROWS_PER_BAND,
    MAX_SPAN_RATIO,
    TemplateIndex,
    compute_num_bands,
    find_licenses,
)
from tideledger.llm.license_templates import TEMPLATES
from tideledger.llm.queries import scan_licenses


def best_containment(text, template):
    """Compute the maximum fraction of template bigrams in any sliding window of the text by brute force."""
    text_bigrams, template_bigrams = (
        list(pairwise(re.findall(r"[^\W_]+", content.lower())))
        for content in (text, template)
    )
    max_span = ceil(MAX_SPAN_RATIO * len(template_bigrams))
    return max(
        len({*text_bigrams[start : start + max_span]} & {*template_bigrams})
        for start in range(len(text_bigrams))
    ) / len({*template_bigrams})


def test_detects_each_template_with_correct_license_and_span(spark):
    texts = [
        f"é😀 {prose(n, n)}\n{notice.upper()}\n{prose(1, 20)}"
        for n, (_, notice) in enumerate(TEMPLATES)
    ]
    results = evaluate_column(spark, texts, find_licenses(spark, "text"))
    for (license_id, notice), text, matches in zip(
        TEMPLATES, texts, results, strict=True
    ):
        actual = [
            (
                match["license"],
                text[match["start"] : match["end"]],
                match["containment"],
            )
            for match in matches
        ]
        assert actual == [(license_id, notice.upper().rstrip("."), 1)]


def test_detects_reworded_notices_and_spdx_identifiers():
    expected = {
        "Distributed under the MIT License": ["MIT"],
        "Available under the terms of the MIT license.": ["MIT"],
        "license = 'Apache 2.0'": ["Apache-2.0"],
        "License: CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Photo shared as CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "/* SPDX-License-Identifier: LGPL-2.0-only */": ["LGPL-2.0"],
        "SPDX-License-Identifier: NOASSERTION": [],
        "They met under the MIT dome.": [],
    }
    texts = [f"{prose(1, 30)}\n{notice}\n{prose(2, 30)}" for notice in expected]
    results = TemplateIndex(TEMPLATES, 0.8, 1e-6).scan(pa.array(texts)).to_pylist()
    assert [[match["license"] for match in matches] for matches in results] == list(
        expected.values()
    )


def test_lsh_banding_finds_all_brute_force_matches():
    rng, outcomes = random.Random(1), set()
    for template in TEMPLATES:
        notice = template[1]
        variants = [
            apply_random_edits(notice, seed, rng.randint(0, 1 + len(notice) // 30))
            for seed in range(30)
        ]
        texts = [
            f"{prose(seed, seed)} {variant} {prose(seed, 10)}"
            for seed, variant in enumerate(variants)
        ]
        results = TemplateIndex([template], 0.8, 1e-6).scan(pa.array(texts)).to_pylist()
        for text, matches in zip(texts, results, strict=True):
            max_containment = best_containment(text, notice)
            assert [match["containment"] for match in matches] == (
                [max_containment] if max_containment >= 0.8 else []
            )
            outcomes.add((max_containment >= 0.8, max_containment == 1))
    assert len(outcomes) == 3


@pytest.mark.parametrize("similarity", [0.2, 1 / 3, 0.5])
def test_num_bands_is_minimal_for_target_false_negative_rate(similarity):
    band_miss_probability = 1 - similarity**ROWS_PER_BAND
    num_bands = compute_num_bands(similarity, 1e-6)
    assert (
        band_miss_probability**num_bands
        <= 1e-6
        < band_miss_probability ** (num_bands - 1)
    )


def test_ignores_scattered_words_and_reports_repeated_notices(spark):
    scattered = (
        f"released under {prose(1, 30)} under the MIT {prose(2, 30)} MIT license"
    )
    repeated = f"{prose(3, 60_000)} All rights reserved. Released under the MIT License. All rights reserved."
    results = evaluate_column(
        spark,
        [*EDGE_CASE_TEXTS, scattered, "all rights", "reserved", repeated],
        find_licenses(spark, "text"),
    )
    assert not any(results[:-1])
    assert [match["license"][:10] for match in results[-1]] == [
        "LicenseRef",
        "MIT",
        "LicenseRef",
    ]
    assert evaluate_column(spark, [], find_licenses(spark, "text")) == []
    assert evaluate_column(
        spark, [repeated], find_licenses(spark, "text", templates=[])
    ) == [[]]


def test_flags_exactly_the_sample_documents_that_mention_licenses(spark, medium_dir):
    license_pattern = re.compile("license|rights reserved", re.IGNORECASE)
    expected = {
        row["doc_id"]: bool(license_pattern.search(row["text"]))
        for row in read_sample_rows(medium_dir)
    }
    results = to_tuples(scan_licenses(spark, medium_dir).select("doc_id", "n_notices"))
    assert {doc_id: num_notices > 0 for doc_id, num_notices in results} == expected
    assert any(expected.values())
