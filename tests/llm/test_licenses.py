import random

import pytest

from docmart.llm.license_templates import TEMPLATES, LicenseTemplate
from docmart.llm.licenses import required_band_count, scan_licenses
from tests.llm.corpora import as_docs, collect_by_id, apply_random_edits, random_words


def shingles(words):
    return set(zip(words, words[1:], words[2:]))


def test_each_builtin_template_matches_only_its_own_license(spark):
    rng = random.Random(1)
    offsets = [rng.randrange(300) for _ in TEMPLATES]
    texts = [
        " ".join(
            [
                *random_words(rng, offset),
                template.text.upper().replace(" ", "\n * "),
                *random_words(rng, 20),
            ]
        )
        for offset, template in zip(offsets, TEMPLATES)
    ]
    multi_license_text = (
        "Code under the MIT license. "
        + " ".join(random_words(rng, 9))
        + " Pictures: CC BY-SA 4.0"
    )
    rows = collect_by_id(
        scan_licenses(
            as_docs(spark, [*texts, multi_license_text, "a license to drive"])
        )
    )
    for doc_id, template in enumerate(TEMPLATES):
        actual = [
            (m["license"], m["containment"], m["first_word"])
            for m in rows[doc_id]["licenses"]
        ]
        assert actual == [(template.license, 1, offsets[doc_id])]
    assert [m["license"] for m in rows[len(texts)]["licenses"]] == [
        "CC-BY-SA-4.0",
        "MIT",
    ]
    assert rows[len(texts) + 1]["license"] is None


def test_edited_template_detection_matches_brute_force_containment(spark):
    rng = random.Random(2)
    template_words = [random_words(rng, size) for size in (12, 27, 28, 60, 104, 400)]
    templates = [
        LicenseTemplate(f"L{i}", " ".join(words))
        for i, words in enumerate(template_words)
    ]
    texts, expected = [], []
    for i in rng.choices(range(len(template_words)), k=300):
        edited = apply_random_edits(
            rng, template_words[i], rng.randint(0, len(template_words[i]) // 9)
        )
        containment = len(shingles(edited) & shingles(template_words[i])) / len(
            shingles(template_words[i])
        )
        # Fragments of other templates lower the window's similarity, but not its containment.
        noise = [
            word
            for other in template_words
            if other is not template_words[i]
            for word in other[:6]
        ]
        texts.append(
            " ".join([*random_words(rng, rng.randrange(500)), *noise, *edited])
        )
        expected.append([(f"L{i}", containment)] if containment >= 0.8 else [])
    rows = collect_by_id(
        scan_licenses(
            as_docs(spark, texts), [*templates, LicenseTemplate("short", "two words")]
        )
    )
    actual = [
        [(m["license"], m["containment"]) for m in rows[doc_id]["licenses"]]
        for doc_id in range(300)
    ]
    assert actual == expected and 20 < expected.count([]) < 200


@pytest.mark.parametrize("similarity, rows", [(0.2, 1), (0.2, 2), (0.9, 4), (1, 3)])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity, rows):
    num_bands = required_band_count(similarity, rows, 1e-4)
    band_miss_prob = 1 - similarity**rows
    assert band_miss_prob**num_bands <= 1e-4 < band_miss_prob ** (num_bands - 1)
