"""Tests for scalar functions on hand-picked values. All numbers and passwords are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmart.functions import arrays, dates, names, rendering, text

FIRST_OF_FEBRUARY = date(2020, 2, 1)
CASES = {
    dates.parse_day: {
        **dict.fromkeys(
            ["01022020", "01-02-2020", "01/02.2020", " 01 02 2020"], FIRST_OF_FEBRUARY
        ),
        **dict.fromkeys(
            ["31022020", "00000000", "01010000", "1.2.2020", "01022020\n", "", None]
        ),
    },
    dates.display_day: {
        "31022020": "31-02-2020",
        "01-02-2020": None,
        "": None,
        None: None,
    },
    text.is_blank: {
        None: True,
        "": True,
        "\N{IDEOGRAPHIC SPACE}\n": True,
        "\u200b": False,
    },
    text.sequence_position: {
        " 02": 2,
        "999999999": 999999999,
        "-1": 10**9,
        None: 10**9,
    },
    text.person_of: {"00 00-01\t": "000001", " - ": None},
    text.is_xml_name: {"a.XML": True, ".xml": True, "a.xml\n": False, "axml": False},
    text.folder_name: {"a\\b\\c.xml": "a\\b", "c.xml": ""},
    names.pascal_name: {
        "lab-data_v1": "LabDataV1",
        "1st æble": "N1stÆble",
        "--": "Id",
        "aB": "AB",
    },
    names.column_key: {"Lab-Data": "labdata", "_1": "n1", "_": "id"},
    names.namespace_token: {
        "http://x.example/lab-data/": "LabData",
        "urn:v1.2": "N2",
        " ": "Ns",
    },
    rendering.masked: {
        "0000001234": "********34",
        "123": "*23",
        "12": "**",
        "": "",
        None: None,
    },
    rendering.csv_cell: {
        'a"b': '"a""b"',
        "a,b": '"a,b"',
        "a\rb": '"a\rb"',
        " a": " a",
        None: "",
    },
    rendering.redact_secrets: {
        'run --connection "Server=x;Pwd=made-up" --audit': "run --connection *** --audit",
        "Password = 'made;up';User=u;PWD=;oldpwd=kept": "Password = ***;User=u;PWD=;oldpwd=kept",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function_returns_expected_values(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in CASES[function]], "value string"
    )
    assert (
        dict(input_df.select("value", function("value")).collect()) == CASES[function]
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.none() | st.integers(0, 4)), min_size=30))
def test_first_occurrence_indices_match_list_index(spark, lists):
    df = spark.createDataFrame([(values,) for values in lists], "values array<int>")
    for values, indices in df.select(
        "values", arrays.first_occurrence_indices(F.col("values"))
    ).collect():
        assert indices == [values.index(value) for value in values]
