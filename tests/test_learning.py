"""Tests for the code classifier's holdout accuracy and least squares on degenerate features."""

import re
from collections import Counter

import pytest

from docmart.learning import finding_codes
from docmart.learning.import_durations import fit_least_squares
from docmart.queries.analytics import learn_code_from_conclusion
from docmart.scratch import Scratch
from docmart.sources.store import Store
from docmart.sources.tables import load_stored_mart
from tests.support.odd_tables import write_tables
from tests.support.results import assert_same_rows


def test_classifier_beats_majority_baseline_on_holdout(spark, sample_dir, tmp_path):
    rows = learn_code_from_conclusion(spark, sample_dir, str(tmp_path)).collect()
    [(majority_label, _)] = Counter(
        r.label for r in rows if r.label and not r.held_out
    ).most_common(1)
    holdout_rows = [row for row in rows if row.label and row.held_out]
    accuracy = sum(row.label == row.predicted_code for row in holdout_rows) / len(
        holdout_rows
    )
    baseline = sum(row.label == majority_label for row in holdout_rows) / len(
        holdout_rows
    )

    assert accuracy > baseline + 0.3
    metrics = Store(spark, str(tmp_path)).read(finding_codes.ACCURACY).head()
    assert tuple(metrics) == pytest.approx((len(holdout_rows), accuracy, baseline))


def test_holdout_labels_do_not_leak_and_every_row_gets_a_prediction(spark, tmp_path):
    # Synthetic conclusions. A row is held out if its text length is divisible by five.
    specimens = {
        1: (["re", None, "d mole"], ["T1", " m1", "M9"]),
        2: (["blue lump"], ["M2"]),
        3: (["blue spot"], ["M2"]),
        4: (["RED moles!"], ["M7"]),
        5: (["strange"], ["T1"]),
        6: ([" "], ["M1"]),
    }
    texts, diagnoses = [], []
    for mate_id, (fragments, codes) in specimens.items():
        for i, fragment in enumerate(fragments):
            key_fields = {
                "text_id": -len(texts),
                "mate_id": mate_id,
                "sekvensnr": str(i * 5),
            }
            texts.append(key_fields | {"text_kind": "KONK", "fritekst": fragment})
        for code in codes:
            diagnoses.append(
                {"diag_id": len(diagnoses), "mate_id": mate_id, "snomedkode": code}
            )
    write_tables(tmp_path, {"report_texts": texts, "diagnoses": diagnoses})

    assert_same_rows(
        learn_code_from_conclusion(spark, str(tmp_path)),
        [
            (1, "M1", False, "M1"),
            (2, "M2", False, "M2"),
            (3, "M2", False, "M2"),
            (4, "M7", True, "M1"),
            (5, None, False, "M2"),
        ],
    )


def test_splitting_long_conclusion_preserves_whole_words(spark, tmp_path):
    words = [f"w{'o' * (i % 90)}rd{i}" for i in range(200)]
    text = ", ".join(words)
    fragments = [
        {
            "text_id": pos,
            "mate_id": 1,
            "text_kind": "KONK",
            "fritekst": text[pos : pos + 2],
        }
        for pos in range(0, len(text), 2)
    ]
    write_tables(tmp_path, {"report_texts": fragments})
    with Scratch(spark) as scratch:
        conclusions = finding_codes.read_conclusions(
            load_stored_mart(spark, str(tmp_path)), scratch
        )
        assert_same_rows(conclusions.specimens, [(1, None, len(text) % 5 == 0)])
        passages = [row.text for row in conclusions.passages.collect()]

    assert sorted(re.findall(r"\w+", " ".join(passages))) == sorted(words)
    assert max(map(len, passages)) < len(text) / 3


def test_least_squares_fit_is_exact_with_constant_and_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "double(id) AS x",
        "id * 1e6 AS scaled",
        "7D AS fixed",
        "id % 3 AS z",
        "4 + 2 * x - z AS y",
    )
    fitted = df.select(
        "y", fit_least_squares(df, ["x", "scaled", "fixed", "z"], "y")
    ).collect()
    assert [row[1] for row in fitted] == pytest.approx([row[0] for row in fitted])
