"""Tests for parsing a single XML document into records, leaf values and unknown elements."""

import pytest

from docmart.feeds import EXPORT_FEED, ITEM_FEED
from docmart.sources.xml_records import (
    MalformedXmlError,
    build_extraction_spec,
    extract_records,
    parse_xml,
)


def read(document, layout=EXPORT_FEED):
    records, unknown, _ = extract_records(
        parse_xml(document), build_extraction_spec(layout)
    )
    named_records = []
    for table_no, _, _, ancestors, texts in records:
        table = layout.tables[table_no]
        values = {
            name: text for name, text in zip(table.columns, texts) if text is not None
        }
        named_records.append((table.name, ancestors, values))
    return named_records, [tuple(element.values()) for element in unknown]


def test_repeated_leaf_uses_last_non_blank_value():
    leaves = "<TEAM>1</TEAM><p:team> a<!-- -->&amp;<![CDATA[<b>]]></p:team><TEAM> </TEAM><UNDNR/>"
    records, unknown = read(
        f'<dset xmlns:p="urn:p"><REKV p:INST="" other="x">{leaves}</REKV></dset>'
    )
    assert records == [
        ("DSET", (), {}),
        ("DSETREKV", (0,), {"inst": "", "team": " a&<b>"}),
    ]
    assert unknown == []


def test_extracts_records_but_not_leaves_inside_wrapper_elements():
    records, unknown = read(
        "<A><DSET><REKV><B><TEAM>1</TEAM><MATE/></B><DIAG/></REKV></DSET></A>"
    )
    assert records == [
        ("DSET", (), {}),
        ("DSETREKV", (0,), {}),
        ("DSETREKVMATE", (0, 1), {}),
    ]
    assert unknown == [("A", None, 1), ("B", 1, 1), ("TEAM", 1, 0), ("DIAG", 1, 0)]


def test_choice_records_first_branch_with_schema_casing():
    records, _ = read(
        "<Root><Item><State><FILLED/><Open/></State></Item></Root>", ITEM_FEED
    )
    assert [values for _, _, values in records[2:]] == [
        {"choiceoption": "Filled"},
        {"choiceparentoption": "Filled"},
        {"choiceparentoption": "Open"},
    ]


def test_deep_nesting_does_not_hit_recursion_limit():
    records, unknown = read("<w>" * 5000 + "<DSET/>" + "</w>" * 5000)
    assert (len(records), len(unknown)) == (1, 5000)


# Synthetic test documents that are deliberately malformed or malicious.
@pytest.mark.parametrize(
    "document",
    [
        "",
        "<DSET><REKV/>",
        "<DSET></REKV>",
        "<DSET/><DSET/>",
        "<p:DSET/>",
        b'<?xml version="1.0" encoding="no-such"?><DSET/>',
        '<!DOCTYPE d [<!ENTITY e SYSTEM "file:///made/up">]><DSET>&e;</DSET>',
    ],
)
def test_malformed_documents_are_rejected(document):
    with pytest.raises(MalformedXmlError):
        parse_xml(document)
